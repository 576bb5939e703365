"""Free-text lighting answers against labels given by hand. Most answers are made up for the test."""

from fieldtab.plans.lighting_text import lighting_other_recode, lighting_source, plain_words

LABELLED = {
    "National grid connection": ["NEPA light", "from the mains", "PHCN when available"],
    "Mini-grid": ["mini-grid of the village", "community minigrid"],
    "Electric generator": ["Generator  (shared with 3 compounds)", "lamp from the mosque generator", "groupe électrogène du voisin",
                           "my neighbour's genarator", "JANARETO"],
    "Solar home system": ["neighbour's solar panel, shared", "ÉCLAIRAGE SOLAIRE", "panneaux solaires", "sollar panel"],
    "Solar lantern": ["ɗan fitila na hasken rana", "small solar lamp", "lámpara solar", "solar lanterns"],
    "Kerosene lamp": ["kerosene lantern", "bush lamp", "lampe à pétrole", "hurricane lantern", "kerosne lamp", "fitilar kananzir"],
    "Rechargeable battery": ["inverter from the church", "battery fan with light", "chargeable lantern (Tiger brand)",
                             "lámpara recargable del mercado", "rechargable bulb"],
    "Dry cell battery / torch": ["torchlight", "phone torch", "torche du téléphone", "tocilan", "two torches"],
    "Candle": ["  candle  ", "Bougies", "velas", "candels"],
    "Firewood / open fire": ["fire wood", "feu de bois", "itace"],
    "Other": ["moonlight", "nothing", "???", "oil in a bowl", "12345"],
}


def test_answers_get_the_source_they_describe(spark):
    rows = [(answer, label) for label, answers in LABELLED.items() for answer in answers] + [("kerosene lantern; " * 5000, "Kerosene lamp")]
    found = (spark.createDataFrame(rows, "answer string, label string").withColumn("words", plain_words("answer"))
             .select("answer", "label", lighting_source("words").alias("source")).collect())
    wrong = [(r.answer, r.label, r.source) for r in found if r.source != r.label]
    assert len(wrong) <= 0.05 * len(rows), wrong


def test_every_answer_of_both_surveys_is_coded_once(spark, odd):
    recoded = lighting_other_recode(spark, odd)
    assert recoded.count() == recoded.select("survey", "respondent_id").distinct().count() > 0
    assert recoded.where("code IS NULL OR label IS NULL").isEmpty()
    assert recoded.where("label = 'Other'").isEmpty()
