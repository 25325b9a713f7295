"""DuckDB SQL for scores and training records, shared by the ``*_sql`` modules."""

from cadreflow.functions.regions import PROVINCE_CODES
from cadreflow.schemas import ASSESSMENTS, LOOKUPS, PROFILE_FIELDS, Assessment

YEAR_LABEL_SQL = "if(reg_date < TIMESTAMP '2024-10-01', '2024', '2025')"
QUARTER_LABEL_SQL = "'Q' || (quarter(reg_date) % 4 + 1)"
PROVINCE_CODE_SQL = f"(MAP {PROVINCE_CODES})[upper(trim(province_name, ' '))]"


def score_sql(assessment: Assessment, operand_template: str = "{}") -> str:
    """Build a paper's score expression, applying `operand_template` to responses and answers."""
    responses, answers = (
        ", ".join(
            operand_template.format(f"{prefix}_{k}")
            for k in assessment.question_numbers
        )
        for prefix in ("question", "answer")
    )
    return f"len(list_filter(list_zip([{responses}], [{answers}]), lambda p: p[1] = p[2]))::INTEGER"


_LOOKUP_NAMES_SQL = ", ".join(
    f"(SELECT {lookup.name_column} FROM {lookup.table} n WHERE n.id = {lookup.foreign_key}) "
    f"AS {lookup.name_column}"
    for lookup in LOOKUPS
)
STAFF_PROFILES_SQL = f"""
SELECT {", ".join(PROFILE_FIELDS)} FROM (
    SELECT *, id AS staffid, first_name || ' ' || last_name AS fullname, role AS job_role,
           {YEAR_LABEL_SQL} AS financialyear, {QUARTER_LABEL_SQL} AS quarters,
           {PROVINCE_CODE_SQL} AS isocode
    FROM (SELECT *, {_LOOKUP_NAMES_SQL} FROM registration))"""


def _records_sql(filter_clause: str) -> str:
    result_cols = ", ".join(
        f"{t.date}, coalesce({t.score}, 0) AS {t.score}" for t in ASSESSMENTS
    )
    joins = " ".join(
        f"LEFT JOIN (SELECT id, test_date, {score_sql(t)} AS score FROM {t.table} {filter_clause}) "
        f"AS {t.prefix}(staffid, {t.date}, {t.score}) USING (staffid)"
        for t in ASSESSMENTS
    )
    return (
        f"SELECT profile.*, {result_cols} FROM ({STAFF_PROFILES_SQL}) profile {joins}"
    )


TRAINING_RECORDS_SQL = _records_sql("")
LATEST_RECORDS_SQL = _records_sql(
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY test_date DESC NULLS LAST, score DESC) = 1"
)
