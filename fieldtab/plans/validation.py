"""Validation of metadata and answers: choice lists, codes, EA ids, multi-select dummies, ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.functions.text import code_text, join_strings, remove_tokens, split_tokens
from fieldtab.operators.joins import join_on_keys
from fieldtab.operators.reshape import dummy_suffix, select_by_pattern, unpivot
from fieldtab.plans.respondents import kept
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD, SPECS
from fieldtab.session import run_path
from fieldtab.sources.readers import metadata_scan, read_export, table_path
from fieldtab.sources.sinks import write_table


def list_summary(choices: DataFrame, codebooks: DataFrame) -> DataFrame:
    """Per survey and list: size, distinct codes, position range, order check and codebook use.

    Fails the job when a (survey, list_name, name) repeats.
    """
    per_list = choices.groupBy("survey", "list_name").agg(
        F.count(F.lit(1)).alias("n_codes"), F.countDistinct("name").alias("n_distinct"),
        F.min("position").alias("min_position"), F.max("position").alias("max_position"),
        F.countDistinct("position").alias("_positions"))
    checked = per_list.withColumn("n_distinct", F.when(
        F.col("n_codes") == F.col("n_distinct"), F.col("n_distinct")).otherwise(F.raise_error(
            F.concat(F.lit("repeated codes in choice list "), F.col("survey"), F.lit("/"),
                     F.col("list_name")))).cast("long"))
    ordered = ((F.col("min_position") == 1) & (F.col("max_position") == F.col("n_codes"))
               & (F.col("_positions") == F.col("n_codes")))
    used = (codebooks.where(F.col("list_name").isNotNull()).groupBy("survey", "list_name")
            .agg(F.count(F.lit(1)).alias("used_by")))
    out = join_on_keys(checked.withColumn("ordered", ordered), used, ["survey", "list_name"], "left")
    return out.select("survey", "list_name", "n_codes", "n_distinct", "min_position",
                      "max_position", "ordered", F.coalesce("used_by", F.lit(0)).alias("used_by"))


def choice_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load choice lists and codebooks as checked dimension tables; summarise each list."""
    choices = metadata_scan(spark, table_path(data_dir, "choice_lists"), "choice_lists")
    codebooks = metadata_scan(spark, table_path(data_dir, "codebooks"), "codebooks")
    summary = write_table(list_summary(choices, codebooks), run_path(spark, "metadata", "lists"))
    write_table(choices, run_path(spark, "metadata", "choice_lists"))
    write_table(codebooks, run_path(spark, "metadata", "codebooks"))
    return summary


CHECKED_SELECTS = {
    "household": [("q302", "eleclist"), ("q303", "eleclist")]
    + [(f"q604_{i}", "likerttrustlist") for i in range(1, 7)],
    "enterprise": [("q302", "eleclist"), ("q303", "eleclist")]
    + [(f"q604_{i}", "likerttrustlist") for i in range(1, 5)],
}


def code_check(resp: DataFrame, choices: DataFrame, survey: str,
               columns: list[tuple[str, str]]) -> DataFrame:
    """Per column: answered, unknown (decodes to nothing) and missing counts."""
    names = [c for c, _ in columns]
    lists = F.create_map(*[F.lit(x) for c, lst in columns for x in (c, lst)])
    long = unpivot(resp.select(*names), [], names, "column_name", "code")
    counts = (long.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("list_name", lists[F.col("column_name")])
              .withColumn("name", code_text("code")))
    listed = F.broadcast(choices.where(F.col("survey") == survey)
                         .select("list_name", "name").distinct().withColumn("_listed", F.lit(True)))
    joined = join_on_keys(counts, listed, ["list_name", "name"], "left")
    return joined.groupBy("column_name").agg(
        F.sum(F.when(F.col("code").isNotNull(), F.col("n")).otherwise(0)).alias("answered"),
        F.sum(F.when(F.col("code").isNotNull() & F.col("_listed").isNull(), F.col("n"))
              .otherwise(0)).alias("unknown"),
        F.sum(F.when(F.col("code").isNull(), F.col("n")).otherwise(0)).alias("missing")
    ).select(F.lit(survey).alias("survey"), "column_name", "answered", "unknown", "missing")


def select_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-choice answers of both surveys checked against their choice lists."""
    choices = read_export(spark, data_dir, "choice_lists")
    parts = [code_check(kept(spark, data_dir, SPECS[s]), choices, s, cols)
             for s, cols in CHECKED_SELECTS.items()]
    return parts[0].unionByName(parts[1])


def select_questions(codebooks_rows: list, survey: str, columns: list[str]) -> list[tuple]:
    """(question, qtype, list_name) of a survey's select questions that are columns of its table."""
    return sorted((r.name, r.qtype, r.list_name) for r in codebooks_rows
                  if r.survey == survey and r.qtype in ("select_one", "select_multiple")
                  and r.name in columns)


def unknown_codes(resp: DataFrame, questions: list[tuple], choices: DataFrame, survey: str) -> DataFrame:
    """Per question and answer value not defined by its list: respondents giving it.

    ``resp`` has one row per respondent. All questions of a row become one array of answers, so the
    table is read once and reduced to counts per value before they are looked up in the lists.
    """
    answers = []
    for name, qtype, list_name in questions:
        values = F.array(code_text(name)) if qtype == "select_one" else split_tokens(name)
        given = F.coalesce(F.array_distinct(values), F.array().cast("array<string>"))
        answers.append(F.transform(given, lambda value: F.struct(
            F.lit(name).alias("question"), F.lit(list_name).alias("list_name"), value.alias("value"))))
    counts = (resp.select(F.inline(F.flatten(F.array(*answers)))).where(F.col("value").isNotNull())
              .groupBy("question", "list_name", "value").agg(F.count(F.lit(1)).alias("respondents")))
    listed = F.broadcast(choices.where(F.col("survey") == survey)
                         .select("list_name", F.col("name").alias("value")).distinct())
    return counts.join(listed, ["list_name", "value"], "left_anti").select(
        F.lit(survey).alias("survey"), "question", "value", "respondents")


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer codes of select questions that their choice list does not define, per survey."""
    choices = read_export(spark, data_dir, "choice_lists")
    # The codebook is fixed-size metadata: it decides which columns are checked.
    book = read_export(spark, data_dir, "codebooks").distinct().collect()
    parts = []
    for spec in (HOUSEHOLD, ENTERPRISE):
        resp = kept(spark, data_dir, spec)
        questions = select_questions(book, spec.survey, resp.columns)
        parts.append(unknown_codes(resp, questions, choices, spec.survey))
    report = parts[0].unionByName(parts[1])
    return write_table(report, run_path(spark, "unknown_code_report"))


def unmatched_ea_table(hh: DataFrame, ent: DataFrame, frame: DataFrame) -> DataFrame:
    """EA ids typed by kept respondents that match no frame EA, with counts and a suggestion."""
    ids = (hh.select("eaid", F.lit(1).alias("h"), F.lit(0).alias("e"))
           .unionByName(ent.select("eaid", F.lit(0).alias("h"), F.lit(1).alias("e"))))
    counts = ids.groupBy("eaid").agg(F.sum("h").cast("long").alias("households"),
                                     F.sum("e").cast("long").alias("enterprises"))
    frame_ids = frame.select("eaid").distinct()
    unmatched = counts.join(frame_ids, "eaid", "left_anti")
    cleaned = F.upper(remove_tokens("eaid", r"^\s+|\s+$"))
    suggestions = frame_ids.select(F.col("eaid").alias("_cleaned"), F.col("eaid").alias("suggested"))
    out = unmatched.withColumn("_cleaned", cleaned)
    out = out.join(suggestions, "_cleaned", "left")
    return out.select("eaid", "households", "enterprises", "suggested")


def unmatched_ea_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """EA ids typed in the surveys that match no frame EA, with a suggested correction."""
    return unmatched_ea_table(kept(spark, data_dir, HOUSEHOLD).select("eaid"),
                              kept(spark, data_dir, ENTERPRISE).select("eaid"),
                              read_export(spark, data_dir, "enum_areas"))


def dummy_mismatches(resp: DataFrame, key: str, packed: str = "q301") -> DataFrame:
    """Rows where the packed multi-select answer and a per-code dummy column disagree."""
    cols = select_by_pattern(resp, rf"^{packed}__")
    tokens = F.coalesce(split_tokens(packed), F.array().cast("array<string>"))
    long = unpivot(resp.select(key, tokens.alias("_tokens"), *cols), [key, "_tokens"], cols,
                   "_column", "dummy")
    codes = F.create_map(*[F.lit(x) for c in cols for x in (c, dummy_suffix(c))])
    long = long.withColumn("code", codes[F.col("_column")])
    long = long.withColumn("listed", F.array_contains("_tokens", F.col("code")))
    mismatch = ((F.col("listed") & ~F.coalesce(F.col("dummy") == 1, F.lit(False)))
                | (~F.col("listed") & F.coalesce(F.col("dummy") == 1, F.lit(False))))
    return long.where(mismatch).select(key, "code", "listed", F.col("dummy").cast("int"))


def multiselect_dummy_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every disagreement between a household's lighting answer and its per-code dummies."""
    return dummy_mismatches(kept(spark, data_dir, HOUSEHOLD), "hhid")


def _outside(x, lo, hi) -> F.Column:
    c = F.col(x)
    return F.coalesce(~c.between(lo, hi), F.lit(False))


def _known(cond: F.Column) -> F.Column:
    return F.coalesce(cond, F.lit(False))


def quality_rules() -> dict[str, F.Column]:
    """Range rules for kept households; a missing value never breaks a rule."""
    return {
        "age_range": _outside("q106", 10, 110) | _outside("q109", 10, 110),
        "adults_range": _outside("q201", 1, 50),
        "spend_negative": _known((F.col("q218") < 0) & (F.col("q218") != -99)),
        "hours_range": _known(~F.col("q307_3").between(0, 24) & (F.col("q307_3") != 99)),
        "gps_range": _outside("gps_latitude", -90, 90) | _outside("gps_longitude", -180, 180),
        "times": _known(F.col("interview_end") < F.col("interview_start"))
        | _known(F.col("submitted_at") < F.col("interview_start")),
    }


def quality_split(hh: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(counts per rule, clean households, quarantined households with their rule names)."""
    rules = quality_rules()
    names = list(rules)
    broken = F.array_compact(F.array(*[F.when(rules[r], F.lit(r)) for r in names]))
    flagged = hh.withColumn("broken_rules", broken)
    counts = flagged.agg(*[F.count(F.when(rules[r], 1)).alias(r) for r in names])
    per_rule = unpivot(counts, [], names, "rule", "broken")
    clean = flagged.where(F.size("broken_rules") == 0).drop("broken_rules")
    quarantine = (flagged.where(F.size("broken_rules") > 0)
                  .withColumn("rule_list", join_strings("broken_rules", ", ")))
    return per_rule, clean, quarantine


def household_quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split kept households by range rules into clean and quarantine tables; count per rule."""
    per_rule, clean, quarantine = quality_split(kept(spark, data_dir, HOUSEHOLD))
    root = run_path(spark, "household_quality")
    write_table(clean, f"{root}/clean")
    write_table(quarantine, f"{root}/quarantine")
    return per_rule
