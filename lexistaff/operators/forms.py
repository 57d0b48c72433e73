"""Length checks of the bug-report form, applied to every submitted report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.functions.text import utf16_length

# (column, label, required message, minimum, maximum) of each checked field.
REPORT_RULES = (
    ("TITLE", "Bug title", "Bug title is required.", 5, 32),
    ("DESCRIPTION", "Description", "Description is required.", 20, 100),
)


def length_errors(rules=REPORT_RULES):
    """The ordered list of broken-rule messages of a row (empty when valid).

    Lengths count UTF-16 code units, untrimmed, as the browser form does.
    """
    messages = []
    for col, label, required, low, high in rules:
        n = utf16_length(col)
        messages.append(F.when(F.col(col).isNull(), F.lit(required)))
        messages.append(F.when(n < low, F.lit(f"{label} must be at least {low} characters.")))
        messages.append(F.when(n > high, F.lit(f"{label} must be at most {high} characters.")))
    return F.filter(F.array(*messages), lambda m: m.isNotNull())


def validate_report_lengths(reports: DataFrame, key: str = "REPORT_ID", rules=REPORT_RULES) -> DataFrame:
    errors = length_errors(rules)
    return reports.select(key, errors.alias("errors")).withColumn("valid", F.size("errors") == 0)


_U16 = "length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))"

VALIDATE_REPORT_LENGTHS_SQL = f"""
WITH l AS (SELECT REPORT_ID, TITLE, DESCRIPTION, {_U16.format(c='TITLE')} AS lt,
                  {_U16.format(c='DESCRIPTION')} AS ld FROM issue_reports),
e AS (SELECT REPORT_ID, list_filter([
        CASE WHEN TITLE IS NULL THEN 'Bug title is required.' END,
        CASE WHEN lt < 5 THEN 'Bug title must be at least 5 characters.' END,
        CASE WHEN lt > 32 THEN 'Bug title must be at most 32 characters.' END,
        CASE WHEN DESCRIPTION IS NULL THEN 'Description is required.' END,
        CASE WHEN ld < 20 THEN 'Description must be at least 20 characters.' END,
        CASE WHEN ld > 100 THEN 'Description must be at most 100 characters.' END],
      lambda m: m IS NOT NULL) AS errors FROM l)
SELECT REPORT_ID, errors, len(errors) = 0 AS valid FROM e
"""
