"""Code-to-label classifications of the company registry.

The two fixed tables of the model live here as plain data: the sector of each
two-digit activity division and the fleet-size bands. Both turn into a single
``CASE`` expression, evaluated per row inside generated code; no join is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col

# Sector of each two-digit activity division (inclusive ranges). Divisions not
# listed here (such as 4, 34, 40, 44, 48, 54, 57, 67, 76, 83, 89 and 98) have no
# sector. The financial divisions 64-66 are labelled capital goods in the
# source sheet, and that labelling is kept.
SECTOR_DIVISIONS: dict[str, list[tuple[int, int]]] = {
    "ATACADO": [(46, 46)],
    "INDUSTRIA AUTOMOTIVA": [(29, 30)],
    "BENS DE CAPITAL": [(64, 66)],
    "BENS DE CONSUMO": [(10, 12), (14, 16), (31, 31)],
    "DIVERSOS": [(32, 32)],
    "ELETROELETRONICOS": [(26, 27)],
    "ENERGIA": [(35, 35)],
    "FARMACEUTICA": [(21, 21)],
    "INDUSTRIA DA CONSTRUCAO": [(41, 43)],
    "INDUSTRIA DIGITAL": [(62, 63)],
    "MINERACAO": [(5, 9)],
    "PAPEL E CELULOSE": [(17, 18)],
    "PRODUTOS DE AGROPECUARIA": [(1, 3)],
    "QUIMICA-PETROQUIMICA": [(19, 20), (22, 23)],
    "SIDERURGICA-METALURGIA": [(24, 25), (28, 28)],
    "TELECOM": [(58, 61)],
    "TEXTEIS": [(13, 13)],
    "TRANSPORTE": [(49, 53)],
    "VAREJO": [(45, 45), (47, 47)],
    "SERVICOS DE SANEAMENTO BASICO": [(36, 39)],
    "SERVICOS DE ALOJAMENTO/ALIMENTACAO": [(55, 56)],
    "SERVICOS ADMINISTRATIVOS": [(68, 68), (77, 82)],
    "SERVICOS PROFISSIONAIS E TECNICOS": [(69, 75), (95, 95)],
    "SERVICOS DE EDUCACAO": [(85, 85)],
    "SERVICOS DE SAUDE": [(86, 88)],
    "SERVICOS DIVERSOS": [(33, 33), (84, 84), (90, 94), (96, 97), (99, 99)],
}

# Fleet-size bands over light + heavy vehicles: inclusive bounds, the last open-ended.
FLEET_BANDS: list[tuple[int, int | None, str]] = [
    (0, 5, "0 a 5"),
    (6, 10, "6 a 10"),
    (11, 15, "11 a 15"),
    (16, 30, "16 a 30"),
    (31, 50, "31 a 50"),
    (51, None, "> 50"),
]


def expand_ranges(ranges: Iterable[tuple[int, int]]) -> list[int]:
    return [v for lo, hi in ranges for v in range(lo, hi + 1)]


def map_codes(c: str | Column, groups: dict[str, Sequence[int]]) -> Column:
    """Label of the group whose code set holds the value; unlisted or NULL -> NULL.

    The groups become one literal map, so each row does a single lookup.
    """
    pairs = []
    for label, codes in groups.items():
        for code in codes:
            pairs += [F.lit(code).cast("bigint"), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(c).cast("bigint"))


def sector_groups() -> dict[str, list[int]]:
    return {label: expand_ranges(r) for label, r in SECTOR_DIVISIONS.items()}


def sector_of(division: str | Column) -> Column:
    """Sector label of a two-digit division number."""
    return map_codes(division, sector_groups())


def band_values(c: str | Column, bands: Sequence[tuple[int, int | None, str]] = FLEET_BANDS) -> Column:
    """Label of the inclusive band holding the value; below every band or NULL -> NULL."""
    value = _col(c)
    expr = None
    for lo, hi, label in bands:
        cond = value >= lo if hi is None else value.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
