"""Constants of the shelter domain.

Every value here must stay as written: the cleaning rules, category lists and
thresholds define what the published tables contain.
"""

# Text values that mean "missing" in the export files, matched exactly and
# case-sensitively (the default missing-value markers of common CSV readers).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Accepted intake types, outcome types and age groups.
INTAKE_TYPES = ("Stray", "Owner Surrender", "Public Assist", "Wildlife", "Euthanasia Request")
OUTCOME_TYPES = (
    "Adoption", "Transfer", "Return to Owner", "Euthanasia", "Died", "Disposal",
    "Rto-Adopt", "Missing", "Relocate",
)
AGE_GROUPS = ("Puppy", "Kitten", "Young", "Adult", "Senior")

# Days per age unit; the unit is matched lower-cased, singular or plural.
AGE_UNIT_DAYS = (
    (("year", "years"), 365),
    (("month", "months"), 30),
    (("week", "weeks"), 7),
    (("day", "days"), 1),
)

# Age group bounds in days: below YOUNG_FROM a dog is a Puppy and a cat a
# Kitten; below ADULT_FROM Young; below SENIOR_FROM Adult; otherwise Senior.
YOUNG_FROM_DAYS = 365
ADULT_FROM_DAYS = 1095
SENIOR_FROM_DAYS = 2920
AGE_GROUP_SPECIES = ("Dog", "Cat")
BABY_GROUP = (("Dog", "Puppy"), ("Cat", "Kitten"))

# A colour label whose slash is part of the name rather than a cross, and the
# text it is rewritten to (case-sensitive) before breeds are standardised.
PROTECTED_LABEL = "Black/Tan"
PROTECTED_LABEL_REWRITE = "Black-Tan"

# A slash marks a cross: keep the text before the first slash plus this suffix.
CROSS_MARK = "/"
CROSS_SUFFIX = " Mix"

# Breed alias rules applied after the cross rule, first match wins.  Each rule
# lists lower-case substrings that must all occur (case-insensitively).
BREED_ALIASES = (
    (("american pit bull terrier", "mix"), "Pit Bull Mix"),
    (("american pit bull terrier",), "Pit Bull"),
    (("queensland heeler", "mix"), "Australian Cattle Dog Mix"),
    (("queensland heeler",), "Australian Cattle Dog"),
    (("oriental sh mix",), "Oriental Shorthair Mix"),
)

# Timestamp layouts of the two export logs.
INTAKE_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
OUTCOME_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"

# Gold-layer parameters.
ADOPTION = "Adoption"
ADOPTION_SPECIES = ("Dog", "Cat")
MIN_SEGMENT_STAYS = 10
LONG_STAY_DAYS = 70

# Dashboard parameters.
RELIABLE_MIN_STAYS = 50
EXTREMES_DEFAULT = 8
EXTREMES_MIN = 3
EXTREMES_MAX = 12
HISTOGRAM_BINS = 20

# Expected silver size band on the full data, to catch truncated loads.
SILVER_ROW_BAND = (70_000, 85_000)
FULL_DATA_TAG = "full_data"

# Fixture sampling: target size, seed, and the breed text that forces an animal in.
SAMPLE_SIZE = 3000
SAMPLE_SEED = 42
SAMPLE_FORCE_TEXT = "Black/Tan"

# Placeholder id shared by unidentified wildlife and bulk arrivals (a hot key).
PLACEHOLDER_ID = "A000000000"

# Raw column lists of the two logs, in export order.
INTAKE_COLUMNS = (
    "animal_id", "name", "datetime", "datetime2", "found_location", "intake_type",
    "intake_condition", "animal_type", "sex_upon_intake", "age_upon_intake", "breed", "color",
)
OUTCOME_COLUMNS = (
    "animal_id", "name", "datetime", "monthyear", "date_of_birth", "outcome_type",
    "outcome_subtype", "animal_type", "sex_upon_outcome", "age_upon_outcome", "breed", "color",
)
