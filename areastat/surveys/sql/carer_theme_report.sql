-- uses: carer_survey_themes
SELECT theme, theme_order, base, max(base_weight) AS base_weight, multiple_response,
       list({'category': category, 'pct': pct} ORDER BY list_order) AS answers, geo_level
FROM carer_survey_themes
JOIN (VALUES ('search', 1, 'women carers who said whether they searched for a service'),
             ('reasons', 2, 'women carers who did not search for a service'),
             ('preference', 3, 'women carers who named a preferred place of care'),
             ('willingness', 4, 'all women carers')) bases(theme, theme_order, base) USING (theme)
GROUP BY ALL
