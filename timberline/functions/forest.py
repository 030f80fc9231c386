"""Forest classification constants and expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regional forest-type codes grouped as pine and as mixed conifer.
PINE_CODES = ("EP", "JP", "KP", "LP", "PP", "PD", "PL", "WW", "WB", "PW")
MIXED_CONIFER_CODES = ("MB", "MD", "MF", "MH", "MP", "RF", "WF")

PINE = "pine"
MIXED_CONIFER = "mixed_conifer"
OTHER = "other"

# Priority of the three regional forest-type maps in the mosaic: the first
# map that covers a cell gives its label.
MAP_PRIORITY = ("north", "south", "north_interior")

# The thirteen harvest treatments: four thinning intensities crossed with
# three thinning methods, plus clearcut.
TREATMENTS = (
    "20_Proportional_Thin",
    "20_Thin_From_Above",
    "20_Thin_From_Below",
    "40_Proportional_Thin",
    "40_Thin_From_Above",
    "40_Thin_From_Below",
    "60_Proportional_Thin",
    "60_Thin_From_Above",
    "60_Thin_From_Below",
    "80_Proportional_Thin",
    "80_Thin_From_Above",
    "80_Thin_From_Below",
    "Clearcut",
)

# The five residue measures (tons per acre) of the residue table.
MEASURES = (
    "Stem6to9_tonsAcre",
    "Stem4to6_tonsAcre",
    "Stem9Plus_tonsAcre",
    "Branch_tonsAcre",
    "Foliage_tonsAcre",
)

# Class id that stands for "no data" (no class, or a cluster covering no cell).
NODATA_CLASS = -2147483648

# Square metres per acre (international acre).
SQUARE_METRES_PER_ACRE = 4046.8564224


def classify_code(code: Column) -> Column:
    """pine / mixed_conifer / other for a regional forest code; exact match, null is other."""
    return (
        F.when(code.isin(*PINE_CODES), F.lit(PINE))
        .when(code.isin(*MIXED_CONIFER_CODES), F.lit(MIXED_CONIFER))
        .otherwise(F.lit(OTHER))
    )


def map_priority(map_name: Column) -> Column:
    """1-based priority of a regional map; unknown maps sort last."""
    expr = F.lit(len(MAP_PRIORITY) + 1)
    for i, name in reversed(list(enumerate(MAP_PRIORITY, start=1))):
        expr = F.when(map_name == name, F.lit(i)).otherwise(expr)
    return expr


def treatment_id(treat_name: Column) -> Column:
    """Alphabetical rank 1-13 of a treatment name; null for unknown names."""
    pairs = []
    for i, name in enumerate(sorted(TREATMENTS), start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)[treat_name]
