"""A model of women's weekly care hours, trained on the time-use survey and applied to census tracts."""
