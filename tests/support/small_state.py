"""A synthetic single-state dataset, small enough to verify expected results by hand.

| Tract | Municipality | Care load | Elders     | Nearby facilities               |
| 0010  | 001 Álamo    | 10        | 5          | private childcare and a kitchen |
| 0020  | 001 Álamo    | 20        | 5          |                                 |
| 0030  | 002 Bravo    | 20        | suppressed |                                 |
| 0040  | 002 Bravo    | 12        | 40         |                                 |
| 0050  | 003 Cedro    | 20        | 5          | public childcare                |
| 0060  | 003 Cedro    | suppressed | 5         | unknown (no tract coordinates)  |

Every tract has 100 women of working age. Bravo also has a childcare centre without coordinates.
"""

from datetime import date, timedelta
from pathlib import Path

from areastat.census.areas import LEVEL_LABELS
from tests.support.tables import NEW_YEAR, write_tables

TRACT_20 = "0900100010020"
TRACT_30 = "0900200010030"
TRACT_40 = "0900200010040"
TRACT_50 = "0900300010050"


def write_small_state(output_dir: Path) -> str:
    return write_tables(
        output_dir,
        **_make_place_tables(),
        **_make_survey_tables(),
        **_make_plan_tables(),
        **_make_marketplace_tables(),
    )


def _area(level, mun, mun_name, ageb, population, women, children, elders="5"):
    counts = dict(
        pobtot=population, p_15ymas_f=women + 20, p_60ymas_f=20, p_0a2=children
    )
    counts |= dict(p_3a5=0, pcdisc_mot2=0, tothog=10)
    base_row = dict(
        nom_loc=LEVEL_LABELS[level],
        mun=mun,
        nom_mun=mun_name,
        ageb=ageb,
        p_60ymas=elders,
    )
    return base_row | {column: str(count) for column, count in counts.items()}


def _listing(establishment_id, activity_code, mun, tract, **overrides):
    location = dict(cve_mun=mun, ageb=f"00{tract}", latitud=str(tract), longitud="0")
    return (
        dict(id=establishment_id, codigo_act=activity_code, fecha_alta="2020-01")
        | location
        | overrides
    )


def _make_place_tables():
    geocoded_tracts = (("001", 10), ("001", 20), ("002", 30), ("002", 40), ("003", 50))
    nursery = _listing(
        "a",
        "624411",
        "001",
        10,
        per_ocu=" 0 a 5 personas",
        nom_estab='Niños "del"\nSol',
    )
    return {
        "census": [
            _area("state", "000", "", "0000", 9000, 1000, 300),
            _area("municipality", "001", "Álamo", "0000", 1000, 400, 80),
            _area("municipality", "002", "Bravo", "0000", "*", 400, 80),
            _area("municipality", "003", "Cedro", "0000", 500, 200, 160),
            _area("tract", "001", "Álamo", "0010", 300, 100, 10),
            _area("tract", "001", "Álamo", "0020", 300, 100, 20),
            _area("tract", "002", "Bravo", "0030", 300, 100, 20, elders="N/D"),
            _area("tract", "002", "Bravo", "0040", 300, 100, 12, elders="40"),
            _area("tract", "003", "Cedro", "0050", 300, 100, 20),
            _area("tract", "003", "Cedro", "0060", 100, 100, "*"),
        ],
        "establishments": [
            *(
                _listing(f"shop {tract}", "461110", mun, tract)
                for mun, tract in geocoded_tracts
            ),
            nursery,
            nursery,
            _listing("b", "624412", "003", 50, per_ocu="11 a 30 personas"),
            _listing("c", "624411", "2", 99, latitud=None),
            _listing("d", "624212", "001", 10, fecha_alta="2020-13"),
            nursery | dict(edicion="2020-03"),
            nursery | dict(edicion="2020-03", id="closed"),
        ],
    }


def _make_survey_tables():
    young_woman = dict(edad="20", cond_aee="1", niv="03", gra="3", tloc="1")
    young_woman |= dict(cuid_int_0a5_sin_cp="6", cuid_int_60mas_sin_cp="6")
    return {
        "carer_survey": [
            dict(
                fac_cui="2",
                edad="30",
                p5_6="1",
                p6_42="2",
                p6_45_01="1",
                p6_45_02="1",
                p6_46="1",
                p6_47="1",
            ),
            dict(fac_cui="2", edad="50", p5_6="9", p6_42="1", p6_45_03="1"),
            dict(fac_cui="4", sexo="1", p5_6="1", p6_47="1"),
            dict(fac_cui="0", edad=" ", p5_6="6"),
        ],
        "household_members": [
            dict(paren="1", sexo="2", edad="30", fac_hog="0"),
            dict(edad="3", p3_6_6="4", fac_hog="3"),
            dict(fac_hog="9"),
            dict(llavehog="g", edad="70", p3_6_6="3", fac_hog="1"),
            dict(llavehog="g", edad="5"),
        ],
        "time_use": [
            young_woman | dict(trab_no_rem_cuid_hog="10"),
            dict(
                llavehog="g", edad="55", niv="00", fac_per="3", trab_no_rem_cuid_hog="2"
            ),
            dict(edad="13", fac_per="4"),
            dict(
                sexo="1",
                cve_ent="10",
                trab_no_rem_cuid_hog="4",
                cuid_int_0a5_sin_cp="2",
            ),
        ],
    }


def _make_plan_tables():
    pessimistic = dict(
        adopcion=0.01,
        horas_semana_familia=6.0,
        subsidio_hora=20.0,
        meses_estado_estable=24,
    )
    return {
        "scenarios": [
            dict(probabilidad=0.5),
            pessimistic | dict(probabilidad=0.3),
            dict(plan_id=2),
        ],
        "scenario_overrides": [
            {},
            pessimistic,
            pessimistic | dict(con_revision=False),
            dict(tasa_descuento_anual=0.0),
            dict(subsidio_hora=20.0),
            dict(escenario_id=99),
            dict(id=1),
        ],
    }


def _make_marketplace_tables():
    return {
        "app_users": [
            dict(ageb=TRACT_20),
            dict(perfil="necesita_cuidado"),
            dict(perfil="visitor"),
        ],
        "care_services": [
            dict(disponibilidad="Mañanas, tardes"),
            dict(
                cuidadora_id=99,
                tipo_cuidado="traslados",
                tarifa_min=200,
                tarifa_max=300,
            ),
        ],
        "care_requests": [
            dict(ageb=TRACT_20, horario="tarde y fines de semana"),
            dict(ageb=""),
            dict(
                ageb="090010001002a",
                creado_en=NEW_YEAR + timedelta(days=31, microseconds=-1),
            ),
            dict(ageb="0999900010010", creado_en=NEW_YEAR + timedelta(days=31)),
        ],
        "match_decisions": [
            dict(respondida_en=NEW_YEAR),
            dict(estado="pendiente"),
            dict(solicitud_id=2, servicio_id=2, estado="rechazada"),
            dict(solicitud_id=9, decision="pasar", estado=None),
        ],
        "work_hours": [
            {},
            dict(vinculacion_id=2),
            dict(vinculacion_id=4),
            dict(fecha=date(2026, 6, 30), horas=3),
            dict(fecha=date(2030, 1, 1)),
            dict(id=1),
        ],
        "follow_ups": [
            dict(tipo="problema"),
            dict(tipo="evaluacion", puntuacion=4),
            dict(tipo="evaluacion", puntuacion=9),
            dict(usuario_id=3),
            dict(id=1, tipo="problema"),
        ],
    }
