"""Encounter table columns and clinical constants shared by all jobs."""

ID_COLUMNS = ("encounter_id", "patient_nbr")

COUNT_COLUMNS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)
DIAGNOSIS_COLUMNS = ("diag_1", "diag_2", "diag_3")
LAB_TEST_COLUMNS = ("max_glu_serum", "a1cresult")
CODED_COLUMNS = ("admission_type_id", "discharge_disposition_id", "admission_source_id")

DRUG_COLUMNS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)

# The 48 columns ingested as raw strings, in table order.
TEXT_COLUMNS = (
    "race",
    "gender",
    "age",
    "weight",
    *CODED_COLUMNS,
    "time_in_hospital",
    "payer_code",
    "medical_specialty",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    *DIAGNOSIS_COLUMNS,
    "number_diagnoses",
    *LAB_TEST_COLUMNS,
    *DRUG_COLUMNS,
    "med_change",
    "diabetesmed",
    "readmitted",
)
ENCOUNTER_COLUMNS = (*ID_COLUMNS, *TEXT_COLUMNS)

# Drugs prescribed often enough to be useful as model features.
MODEL_DRUG_COLUMNS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "glimepiride",
    "glipizide",
    "glyburide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "insulin",
    "glyburide_metformin",
)

# Excluded from the predictors: race (retained for audits only), weight (mostly missing) and payer (not clinical).
CATEGORICAL_PREDICTORS = (
    "gender",
    "age",
    *CODED_COLUMNS,
    "medical_specialty",
    *DIAGNOSIS_COLUMNS,
    *LAB_TEST_COLUMNS,
    *MODEL_DRUG_COLUMNS,
    "med_change",
    "diabetesmed",
)
PREDICTORS = tuple(
    name for name in TEXT_COLUMNS if name in COUNT_COLUMNS + CATEGORICAL_PREDICTORS
)

# The ten predictors that a nurse can fill in at discharge, in form order.
FORM_PREDICTORS = (
    "age",
    "admission_type_id",
    "medical_specialty",
    "time_in_hospital",
    "number_diagnoses",
    "num_medications",
    "number_inpatient",
    "number_emergency",
    "a1cresult",
    "med_change",
)
FORM_NUMERIC_PREDICTORS = tuple(
    name for name in FORM_PREDICTORS if name in COUNT_COLUMNS
)
FORM_CATEGORICAL_PREDICTORS = tuple(
    name for name in FORM_PREDICTORS if name not in COUNT_COLUMNS
)

AGE_DECADES = tuple(f"[{start}-{start + 10})" for start in range(0, 100, 10))

# Special values in the raw data. In the lab test columns, "None" means the test was not ordered; it is not a missing value.
MISSING_MARKER = "?"
NOT_MEASURED = "None"
EARLY_READMISSION_LABEL = "<30"
PRESCRIBED_STATUSES = ("Up", "Down", "Steady")

# Labels used in models and reports for missing and pooled categories.
NOT_RECORDED = "Sin registro"
OTHER_CATEGORY = "Otras"

# Discharge dispositions that are not eligible for follow-up.
DECEASED_CODES = ("11", "19", "20", "21")
HOSPICE_CODES = ("13", "14")

SEED = 42
DECISION_THRESHOLD = 0.30
HISTORIC_BASE_RATE = 0.114
