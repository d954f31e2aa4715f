"""Business labels used by the dimensions and gold tables.

Each rule is a first-match-wins ``CASE``; a NULL input falls through to the last label.
The value lists are the published category rules of the warehouse models.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre (lower-cased) to genre family; anything else is 'Outros'.
GENRE_FAMILIES = [
    (["sertanejo", "forró", "piseiro"], "Sertanejo"),
    (["funk", "funk carioca"], "Funk"),
    (["samba", "pagode"], "Samba"),
    (["mpb", "bossa nova"], "MPB"),
    (["rock", "rock nacional"], "Rock"),
    (["pop", "pop nacional"], "Pop"),
    (["eletrônica", "house", "techno"], "Eletrônica"),
    (["rap", "hip hop"], "Rap/Hip Hop"),
]
GENRE_OTHER = "Outros"

# Device type to (category, mobility); anything else is ('Other', 'Fixed').
DEVICE_CLASSES = [
    (["mobile", "tablet"], "Mobile", "Portable"),
    (["desktop"], "Desktop", "Fixed"),
    (["smart_speaker"], "Smart Speaker", "Fixed"),
    (["car_system"], "Car System", "Fixed"),
]
DEVICE_OTHER = ("Other", "Fixed")

# Region code to (display name, member states); anything else is ('Desconhecida', 'Outros').
REGIONS = [
    ("southeast", "Sudeste", "SP,RJ,MG,ES"),
    ("south", "Sul", "PR,SC,RS"),
    ("northeast", "Nordeste", "BA,PE,CE,MA"),
    ("north", "Norte", "AM,PA,RO,AC"),
    ("midwest", "Centro-Oeste", "DF,GO,MT,MS"),
]
REGION_OTHER = ("Desconhecida", "Outros")


def genre_category(genre: Column) -> Column:
    expr = None
    for members, family in GENRE_FAMILIES:
        cond = genre.isin(*members)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit(GENRE_OTHER))


def device_category(device: Column) -> Column:
    expr = None
    for members, category, _ in DEVICE_CLASSES:
        cond = device.isin(*members)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(DEVICE_OTHER[0]))


def device_mobility(device: Column) -> Column:
    expr = None
    for members, _, mobility in DEVICE_CLASSES:
        cond = device.isin(*members)
        expr = F.when(cond, F.lit(mobility)) if expr is None else expr.when(cond, F.lit(mobility))
    return expr.otherwise(F.lit(DEVICE_OTHER[1]))


def region_name(code: Column) -> Column:
    expr = None
    for c, name, _ in REGIONS:
        expr = F.when(code == c, F.lit(name)) if expr is None else expr.when(code == c, F.lit(name))
    return expr.otherwise(F.lit(REGION_OTHER[0]))


def region_states(code: Column) -> Column:
    expr = None
    for c, _, states in REGIONS:
        expr = F.when(code == c, F.lit(states)) if expr is None else expr.when(code == c, F.lit(states))
    return expr.otherwise(F.lit(REGION_OTHER[1]))


def duration_category(ms: Column) -> Column:
    return (
        F.when(ms < 180000, F.lit("Curta (<3min)"))
        .when(ms.between(180000, 300000), F.lit("Média (3-5min)"))
        .otherwise(F.lit("Longa (>5min)"))
    )


def danceability_category(x: Column) -> Column:
    return (
        F.when(x > 0.7, F.lit("Alta Dançabilidade"))
        .when(x > 0.4, F.lit("Média Dançabilidade"))
        .otherwise(F.lit("Baixa Dançabilidade"))
    )


def energy_category(x: Column) -> Column:
    return (
        F.when(x > 0.7, F.lit("Alta Energia"))
        .when(x > 0.4, F.lit("Média Energia"))
        .otherwise(F.lit("Baixa Energia"))
    )


def user_segment(plays: Column) -> Column:
    return (
        F.when(plays > 1000, F.lit("Power User"))
        .when(plays > 100, F.lit("Active User"))
        .otherwise(F.lit("Casual User"))
    )


def completion_type(played: Column, duration: Column) -> Column:
    """'Skip' below 30 s; 'Partial' below half the track; otherwise (NULLs included) 'Full'."""
    return (
        F.when(played < 30000, F.lit("Skip"))
        .when(played < duration * 0.5, F.lit("Partial"))
        .otherwise(F.lit("Full"))
    )


def time_of_day(hour: Column) -> Column:
    return (
        F.when(hour.between(6, 11), F.lit("Morning"))
        .when(hour.between(12, 17), F.lit("Afternoon"))
        .when(hour.between(18, 23), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def artist_tier(plays: Column) -> Column:
    return (
        F.when(plays > 10000, F.lit("Superstar"))
        .when(plays > 1000, F.lit("Popular"))
        .when(plays > 100, F.lit("Emerging"))
        .otherwise(F.lit("Niche"))
    )


def track_tier(plays: Column) -> Column:
    return (
        F.when(plays > 5000, F.lit("Viral"))
        .when(plays > 1000, F.lit("Hit"))
        .when(plays > 100, F.lit("Popular"))
        .otherwise(F.lit("Regular"))
    )


def listening_behavior(mean_completion: Column) -> Column:
    m = F.round(mean_completion, 6)
    return (
        F.when(m > 0.8, F.lit("Completer"))
        .when(m > 0.5, F.lit("Partial Listener"))
        .otherwise(F.lit("Skipper"))
    )


def energy_preference(mean_energy: Column) -> Column:
    m = F.round(mean_energy, 6)
    return (
        F.when(m > 0.7, F.lit("High Energy"))
        .when(m > 0.4, F.lit("Medium Energy"))
        .otherwise(F.lit("Low Energy"))
    )


def season_south(month: Column) -> Column:
    """Southern-hemisphere season of a month number."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("Summer"))
        .when(month.isin(3, 4, 5), F.lit("Autumn"))
        .when(month.isin(6, 7, 8), F.lit("Winter"))
        .otherwise(F.lit("Spring"))
    )


def artist_segment(tier: Column, engagement: Column) -> Column:
    return (
        F.when((tier == "Superstar") & (engagement > 50), F.lit("Superstar High Engagement"))
        .when(tier == "Superstar", F.lit("Superstar Regular"))
        .when((tier == "Popular") & (engagement > 60), F.lit("Popular Rising"))
        .otherwise(tier)
    )
