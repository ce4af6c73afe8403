"""Validate the ten discharge form fields and map them to the model's input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnull,
    nullifzero,
    size,
    when,
)

from aftercare.functions.cells import translate, parse_whole_number
from aftercare.schema import AGE_DECADES, FORM_PREDICTORS, NOT_MEASURED

# Each field maps to the FORM_PREDICTORS column at the same position.
FORM_FIELDS = (
    "rango_edad",
    "tipo_admision",
    "servicio_alta",
    "dias_estancia",
    "num_diagnosticos",
    "num_medicamentos",
    "ingresos_previos",
    "urgencias_previas",
    "resultado_a1c",
    "cambio_medicacion",
)

# Mappings from form options to the corresponding values in the encounter table.
ADMISSION_TYPES = {
    "Emergency": "1",
    "Urgent": "2",
    "Elective": "3",
    "Newborn": "4",
    "Not Available": "5",
}
A1C_RESULTS = {"No medido": NOT_MEASURED, "Norm": "Norm", ">7": ">7", ">8": ">8"}
MEDICATION_CHANGES = {"Sí": "Ch", "No": "No"}


def _parse_form_fields() -> dict[str, Column]:
    """Return an expression per model column that parses its form field, or is null if the field is invalid."""
    return {
        "age": when(col("rango_edad").isin(*AGE_DECADES), col("rango_edad")),
        "admission_type_id": translate("tipo_admision", ADMISSION_TYPES),
        "medical_specialty": col("servicio_alta"),
        "time_in_hospital": nullifzero(parse_whole_number("dias_estancia")),
        "number_diagnoses": nullifzero(parse_whole_number("num_diagnosticos")),
        "num_medications": parse_whole_number("num_medicamentos"),
        "number_inpatient": parse_whole_number("ingresos_previos"),
        "number_emergency": parse_whole_number("urgencias_previas"),
        "a1cresult": translate("resultado_a1c", A1C_RESULTS),
        "med_change": translate("cambio_medicacion", MEDICATION_CHANGES),
    }


def validate_forms(forms_df: DataFrame) -> DataFrame:
    """Add ``bad_fields``, ``valid`` and the model columns. The model columns are all null for invalid forms."""
    invalid_fields = [
        when(isnull(column), field)
        for field, column in zip(FORM_FIELDS, FORM_PREDICTORS)
    ]
    is_valid = size("bad_fields") == 0
    return (
        forms_df.withColumns(_parse_form_fields())
        .withColumn("bad_fields", array_compact(array(*invalid_fields)))
        .withColumns(
            {
                "valid": is_valid,
                **{name: when(is_valid, col(name)) for name in FORM_PREDICTORS},
            }
        )
    )


def valid_forms(forms_df: DataFrame) -> DataFrame:
    """Return only the valid forms, with the model columns added."""
    return forms_df.withColumns(_parse_form_fields()).dropna(
        subset=list(FORM_PREDICTORS)
    )
