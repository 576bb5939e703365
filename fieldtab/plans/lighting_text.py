"""Giving free-text 'Other' lighting answers the source that they describe."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from fieldtab.operators.joins import choice_list
from fieldtab.plans.respondents import kept
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD
from fieldtab.sources.readers import read_export

# Words for what gives light, without accents, in English, French, Spanish, Hausa, Yoruba and Igbo.
WORDS = {
    "generator": "generator genset gen generateur electrogene generador janareto jenereto",
    "mini-grid": "minigrid mini microgrid",
    "grid": "nepa phcn mains grid disco secteur",
    "sun": "solar sola solaire sun rana oorun anyanwu",
    "lamp": "lamp lantern bulb lampe lanterne ampoule lampara farol fitila atupa oriona",
    "kerosene": "kerosene kerosine paraffin petrole queroseno kananzir bush hurricane",
    "rechargeable": "rechargeable chargeable charging recargable inverter onduleur inversor powerbank caji",
    "torch": "torch torchlight flashlight phone torche telephone linterna tocilan tochi",
    "battery": "battery batterie pile bateria pila batiri batir",
    "candle": "candle bougie vela kyandir abela kandulu",
    "fire": "firewood wood fire bois feu lena fuego itace igi nku",
}

# The first source whose words all occur is the answer's; its label is that of the lighting choice list.
SOURCES = [
    (["generator"], "Electric generator"), (["mini-grid"], "Mini-grid"), (["grid"], "National grid connection"),
    (["sun", "lamp"], "Solar lantern"), (["sun"], "Solar home system"), (["kerosene"], "Kerosene lamp"),
    (["rechargeable"], "Rechargeable battery"), (["torch"], "Dry cell battery / torch"), (["battery"], "Rechargeable battery"),
    (["candle"], "Candle"), (["fire"], "Firewood / open fire"),
]
OTHER = "Other"
#: Shorter words must match exactly; longer ones may have one letter too few, too many or wrong.
TOLERANT_FROM = 6
HOOKED = str.maketrans("ɗɓƙƴ", "dbky")


@F.pandas_udf(ArrayType(StringType()))
def plain_words(texts: pd.Series) -> pd.Series:
    """The distinct words of a text in order, case folded and without accents; a missing text has none."""
    def words(text: str | None) -> list[str]:
        folded = unicodedata.normalize("NFKD", (text or "").casefold().translate(HOOKED))
        letters = "".join(c if c.isalnum() else " " for c in folded if not unicodedata.combining(c))
        return list(dict.fromkeys(letters.split()))
    return texts.map(words, na_action=None)


def _mentions(words: str, subject: str) -> Column:
    exact = WORDS[subject].split()
    tolerant = F.array(*(F.lit(w) for w in exact if len(w) >= TOLERANT_FROM)).cast("array<string>")
    similar = lambda word: F.exists(tolerant, lambda known: F.levenshtein(word, known, 1) >= 0)
    plural = lambda word: F.regexp_replace(word, "s$", "")
    return F.exists(words, lambda word: plural(word).isin(exact) | word.isin(exact) | ((F.length(word) >= TOLERANT_FROM) & similar(plural(word))))


def lighting_source(words: str) -> Column:
    """Label of the lighting source that an answer's ``words`` describe; ``Other`` if they describe none."""
    label = F.lit(OTHER)
    for subjects, source in reversed(SOURCES):
        found = F.lit(True)
        for subject in subjects:
            found = found & _mentions(words, subject)
        label = F.when(found, F.lit(source)).otherwise(label)
    return label


def lighting_other_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every free-text lighting answer with the choice-list code and label of the source it describes.

    One row per kept respondent of either survey that gave such an answer.
    """
    choices, parts = read_export(spark, data_dir, "choice_lists"), []
    for spec in (HOUSEHOLD, ENTERPRISE):
        answers = kept(spark, data_dir, spec).where(F.trim("q301_other") != "").select(
            F.lit(spec.survey).alias("survey"), F.col(spec.key).alias("respondent_id"), "zone", F.col("q301_other").alias("answer"),
            plain_words("q301_other").alias("words"))
        labelled = answers.withColumn("label", lighting_source("words")).drop("words")
        codes = choice_list(choices, spec.survey, "lightlist").select("label", F.col("name").alias("code"))
        parts.append(labelled.join(F.broadcast(codes), "label", "left").select("survey", "respondent_id", "zone", "answer", "code", "label"))
    return parts[0].unionByName(parts[1])
