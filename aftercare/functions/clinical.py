"""Clinical expressions for an encounter: label, exclusions, bands, diagnosis groups and risk levels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    substring_index,
    trim,
    try_element_at,
    when,
)

from aftercare import schema
from aftercare.functions.cells import (
    DECIMAL_PATTERN,
    as_column,
    parse_decimal,
    case_when,
    is_missing,
    is_one_of,
    matches,
    null_to_missing_marker,
    text_array,
)

# Inclusive ICD-9 ranges for each clinical group. Single-code ranges are the group's symptom codes.
DIAGNOSIS_RANGES = {
    "Neoplasias": ((140, 239),),
    "Circulatorio": ((390, 459), (785, 785)),
    "Respiratorio": ((460, 519), (786, 786)),
    "Digestivo": ((520, 579), (787, 787)),
    "Genitourinario": ((580, 629), (788, 788)),
    "Musculoesqueletico": ((710, 739),),
    "Lesiones": ((800, 999),),
}
DIABETES_CODE = 250
_DIAGNOSIS_CODE_LIMIT = 1000


def early_readmission_label() -> Column:
    """Return the target label: 1 for a readmission within 30 days, otherwise 0 (including for null)."""
    return col("readmitted").eqNullSafe(schema.EARLY_READMISSION_LABEL).cast("int")


def is_excluded(disposition: Column | str = "discharge_disposition_id") -> Column:
    """Check whether the stay ended in death or hospice care."""
    return is_one_of(disposition, schema.DECEASED_CODES + schema.HOSPICE_CODES)


def age_decade_index(age: Column | str) -> Column:
    """Encode the age decade as 0 to 9. Return null for unrecognised values."""
    decade_map = map_from_arrays(
        lit(list(schema.AGE_DECADES)), lit(list(range(len(schema.AGE_DECADES))))
    )
    return try_element_at(decade_map, as_column(age))


def band_index(value: Column, upper_bounds: Sequence[int]) -> Column:
    """Return the index of the value's band, given inclusive upper bounds. Larger values go in an overflow band."""
    cases = [(value <= bound, index) for index, bound in enumerate(upper_bounds)]
    return case_when([*cases, (value.isNotNull(), len(upper_bounds))])


@dataclass(frozen=True)
class Bands:
    """Consecutive integer bands starting at ``lowest``, with inclusive upper bounds."""

    lowest: int
    upper_ends: tuple[int, ...]
    labels: tuple[str, ...]

    def position(self, value: Column) -> Column:
        """Return the zero-based band index, or null if the value is out of range."""
        in_range = value.between(self.lowest, self.upper_ends[-1])
        return when(in_range, band_index(value, self.upper_ends[:-1]))

    def label(self, value: Column) -> Column:
        """Return the band label, or null if the value is out of range."""
        return get(lit(list(self.labels)), self.position(value))


def _lookup_range_group(
    value: Column, ranges: Mapping[str, Sequence[tuple[int, int]]]
) -> Column:
    """Return the group whose range contains the value, or null, with one lookup instead of a test per range.

    The lookup table has one entry per integer and one for the open interval between consecutive integers.
    Call this outside conditional expressions: within a branch, Spark would reparse the value on every use.
    """
    lookup_table = [None] * (2 * _DIAGNOSIS_CODE_LIMIT)
    for group, group_ranges in ranges.items():
        for low, high in group_ranges:
            lookup_table[2 * low : 2 * high + 1] = [group] * (2 * (high - low) + 1)
    value = least(value, lit(_DIAGNOSIS_CODE_LIMIT))
    return get(text_array(lookup_table), (floor(value) + ceil(value)).cast("int"))


def forest_diagnosis_group(code: Column | str) -> Column:
    """Group ICD-9 codes for the random forest. Decimals are kept, so 785.4 does not match symptom code 785."""
    code = as_column(code)
    range_group = _lookup_range_group(parse_decimal(trim(code)), DIAGNOSIS_RANGES)
    fallback = when(is_missing(code), schema.NOT_RECORDED).when(
        code.startswith(str(DIABETES_CODE)), "Diabetes"
    )
    return coalesce(range_group, fallback.otherwise(schema.OTHER_CATEGORY))


def logistic_diagnosis_group(code: Column | str) -> Column:
    """Group ICD-9 codes for the logistic model. Decimals are truncated, so 785.4 is treated as 785."""
    code = trim(null_to_missing_marker(code))
    int_part = when(
        matches(code, DECIMAL_PATTERN), substring_index(code, ".", 1).try_cast("int")
    )
    range_group = _lookup_range_group(
        int_part, DIAGNOSIS_RANGES | {"Diabetes": ((DIABETES_CODE, DIABETES_CODE),)}
    )
    return coalesce(
        range_group,
        when(code.isin(schema.MISSING_MARKER, ""), "Desconocido").otherwise("Otros"),
    )


def risk_level(
    p: Column | str, high_from: float, medium_from: float = schema.HISTORIC_BASE_RATE
) -> Column:
    """Map a probability to its displayed risk level: 'alto', 'medio' or 'bajo'."""
    p = as_column(p)
    return (
        when(p >= high_from, "alto").when(p >= medium_from, "medio").otherwise("bajo")
    )
