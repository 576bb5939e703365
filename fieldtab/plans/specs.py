"""Per-survey specifications: question numbers mean different things in each survey."""

from __future__ import annotations

from dataclasses import dataclass, field

# The strata of the sampling frame in display order.
STRATA = ["Town", "<1hr to large city", "<1hr to int. city", "<1hr to small city/town+"]

# Labels that count as agreeing with a Likert statement.
AGREE_LABELS = ["Somewhat", "A great deal"]

# Shorter display names for two long appliance labels.
APPLIANCE_SHORT_NAMES = {
    "Home thermal appliances (e.g., Kettle, Iron)": "(Kettle, Iron, etc.)",
    "Home mechanical appliances (e.g., Mixer, Blender)": "(Mixer, Blender, etc.)",
}

# Stove report: cleaned stove names and how they are shown, in display order.
STOVE_DISPLAY = [("Electric cooking", "Electric"), ("LPG", "LPG"), ("Biogas", "Biogas"),
                 ("Kerosene", "Kerosene"), ("Solid-fuel", "Biomass")]


@dataclass(frozen=True)
class SurveySpec:
    """Column maps and parameters of one survey."""

    survey: str                 # value of ``survey`` in the choice lists and codebooks
    title: str                  # display name ('Household', 'Enterprise')
    key: str                    # respondent id column
    table: str                  # export name
    profile: list[tuple[str, str, str]]          # (variable, source column, label)
    supply_keep: list[str]                      # electricity sources shown by name
    likert_items: list[tuple[str, str]]         # (column, item)
    likert_survey: str                          # survey whose likert list decodes the items
    appliance_blocks: list[tuple[str, str, str, list[str]]] = field(default_factory=list)
    # (column prefix, list name, block name, codes left out of ownership)


HOUSEHOLD = SurveySpec(
    survey="household", title="Household", key="hhid", table="households",
    profile=[("agehead", "agehead", "Age of household head"),
             ("adults", "q201", "Household adults"),
             ("bicycle", "q207_1", "Number of bicycles"),
             ("motorbike", "q207_2", "Number of motorbikes"),
             ("car", "q207_3", "Number of cars"),
             ("bankcc", "q212", "Share using Bank"),
             ("mobmoney", "q215", "Share using Mobile Money"),
             ("exp", "q218", "Weekly (non-energy) expenditures")],
    supply_keep=["National grid connection", "Electric generator", "Rechargeable battery",
                 "Dry cell battery / torch", "None", "Don't know"],
    likert_items=[("q604_1", "clean_air"), ("q604_2", "light"), ("q604_3", "temperature"),
                  ("q604_4", "food_storage"), ("q604_5", "communication"),
                  ("q604_6", "digital_media")],
    likert_survey="household",
    appliance_blocks=[("q402", "genapplist", "genapp", []), ("q404", "othapplist", "othapp", ["0"])],
)

ENTERPRISE = SurveySpec(
    survey="enterprise", title="Enterprise", key="entid", table="enterprises",
    profile=[("ageowner", "q213_2", "Age of owner"),
             ("ownerfemale", "q213_1", "Female owner"),
             ("bicycle", "q209_1", "Number of bicycles"),
             ("motorbike", "q209_2", "Number of motorbikes"),
             ("car", "q209_3", "Number of cars"),
             ("bankacc", "q214", "Share using Bank"),
             ("mobmoney", "q217", "Share using Mobile Money"),
             ("assets", "q210", "Total assets"),
             ("fte", "q211", "Full-time employees"),
             ("salaries", "q212", "Monthly salaries")],
    supply_keep=["National grid connection", "Electric generator", "Rechargeable battery",
                 "Dry cell battery / torch", "None"],
    likert_items=[("q604_1", "reliable"), ("q604_2", "affordable"),
                  ("q604_3", "sufficient_power"), ("q604_4", "equipment")],
    # The enterprise statements are decoded with the household list.
    likert_survey="household",
    appliance_blocks=[("q401", "genapplist", "genapp", []), ("q403", "othapplist", "othapp", ["0"])],
)

SPECS = {"household": HOUSEHOLD, "enterprise": ENTERPRISE}
