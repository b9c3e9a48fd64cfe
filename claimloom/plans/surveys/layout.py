"""Group survey answers into sections and pivot them into question-by-respondent sheets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count_if,
    desc_nulls_last,
    last,
    lit,
    mode,
    pmod,
    row_number,
    when,
)

from claimloom.functions.aggregates import max_if
from claimloom.functions.columns import is_true, alias_columns
from claimloom.functions.labels import UNKNOWN
from claimloom.operators.ranking import first_per_key, with_row_number
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import stage
from claimloom.plans.surveys.responses import RESPONDENT

SHEET_KEY = ["survey_name", "sheet"]
SHEET_WIDTH = 25
HEADER_QUESTION = "RESPONDENT"
_NUMBERING_BUCKETS = 4096


def assign_sections(answers: DataFrame) -> DataFrame:
    """Return one row per respondent and question, with its section and its position excluding headings.

    A heading is an all-uppercase question. Headings are forward-filled within a respondent, never across them.
    """
    dedup_order = [
        asc_nulls_last(name) for name in ("question_order", "question_text", "answer")
    ]
    respondent_window = Window.partitionBy(*RESPONDENT).orderBy(
        asc_nulls_last("question_order"), "question_id"
    )
    text = col("question_text")
    return (
        first_per_key(answers, [*RESPONDENT, "question_id"], dedup_order)
        .withColumn("heading", is_true(text.rlike(r"\p{Lu}") & ~text.rlike(r"\p{Ll}")))
        .withColumns(
            {
                "position": count_if(~col("heading"))
                .over(respondent_window)
                .cast("int"),
                "section": last(when(col("heading"), text), ignorenulls=True).over(
                    respondent_window
                ),
            }
        )
        .filter("NOT heading")
        .select(
            *RESPONDENT,
            "survey_name",
            "question_id",
            "question_order",
            "position",
            "section",
            "question_text",
            "answer",
        )
    )


def pivot_answer_sheets(sections: DataFrame, width: int = SHEET_WIDTH) -> DataFrame:
    """Pivot each survey's answers to one row per question and one column per respondent, `width` per sheet.

    A single table would need an unbounded number of columns. Sheets keep the schema fixed without dropping
    respondents. Position 0 of each sheet is a header row that identifies its respondents as `account:target`.
    """
    sections = stage(sections.fillna(UNKNOWN, ["survey_name"]))
    respondents = sections.select("survey_name", *RESPONDENT).distinct()
    bucket = pmod(F.hash("account_id"), lit(_NUMBERING_BUCKETS))
    column_assignments = with_row_number(
        respondents, bucket, RESPONDENT, "number", keys="survey_name"
    ).select(
        *respondents.columns,
        *alias_columns(
            sheet=f"(number - 1) DIV {width} + 1", seat=f"(number - 1) % {width} + 1"
        ),
    )
    header = column_assignments.withColumns(
        {
            "question_id": lit(HEADER_QUESTION),
            "is_header": lit(True),
            "answer": concat_ws(":", *RESPONDENT),
        }
    )
    question_aggs = {
        name: mode(name, deterministic=True)
        for name in ("question_order", "section", "question_text")
    }
    answer_aggs = {
        f"respondent_{index:02d}": max_if("answer", f"seat = {index}")
        for index in range(1, width + 1)
    }
    row_order = [
        desc_nulls_last("is_header"),
        asc_nulls_last("question_order"),
        "question_id",
    ]
    return (
        union_all([header, sections.join(column_assignments, respondents.columns)])
        .groupBy(*SHEET_KEY, "is_header", "question_id")
        .agg(*alias_columns(**question_aggs, **answer_aggs))
        .withColumn(
            "position",
            row_number().over(Window.partitionBy(*SHEET_KEY).orderBy(*row_order)) - 1,
        )
        .select(
            *SHEET_KEY,
            "position",
            "question_id",
            "section",
            "question_text",
            *answer_aggs,
        )
    )
