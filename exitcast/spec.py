"""Column definitions for the company table and default model settings."""

from __future__ import annotations

from dataclasses import dataclass

# Descriptive columns at the start of every company table. They are never used as model inputs.
LEADING_COLUMNS = (
    "row_id",
    "startup_id",
    "company",
    "state_code",
    "city",
    "zip_code",
    "category_code",
    "founded_on",
    "description",
)
# The listing ID and the ID of the company it refers to.
KEY_COLUMNS = LEADING_COLUMNS[:2]

# The 30 model inputs in vector order. Saved models and archived reports refer to them by index.
FEATURES = (
    "age_first_funding_year",
    "age_last_funding_year",
    "age_first_milestone_year",
    "age_last_milestone_year",
    "funding_rounds",
    "funding_total_usd",
    "milestones",
    "is_ca",
    "is_ny",
    "is_ma",
    "is_tx",
    "is_otherstate",
    "is_software",
    "is_web",
    "is_mobile",
    "is_enterprise",
    "is_advertising",
    "is_gamesvideo",
    "is_ecommerce",
    "is_biotech",
    "is_consulting",
    "is_othercategory",
    "has_vc",
    "has_angel",
    "has_rounda",
    "has_roundb",
    "has_roundc",
    "has_roundd",
    "avg_participants",
    "is_top500",
)
STATE_FLAGS = FEATURES[7:12]
CATEGORY_FLAGS = FEATURES[12:22]
FLAGS = tuple(name for name in FEATURES if name.startswith(("is_", "has_")))
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in FLAGS)

# Codes with a dedicated one-hot flag, in flag order. The last flag covers all other codes.
STATE_CODES = ("ca", "ny", "ma", "tx")
CATEGORY_CODES = (
    "software",
    "web",
    "mobile",
    "enterprise",
    "advertising",
    "games_video",
    "ecommerce",
    "biotech",
    "consulting",
)
CODE_FLAGS = {
    "state_code": (STATE_CODES, STATE_FLAGS),
    "category_code": (CATEGORY_CODES, CATEGORY_FLAGS),
}
# Features that cannot be derived from a state or category code.
RAW_FEATURES = tuple(
    name for name in FEATURES if name not in STATE_FLAGS + CATEGORY_FLAGS
)

# The outcome: 1 is acquired, 0 is closed, null is still operating. CSV exports use a slash in the column name.
LABEL = "acq_closed"
EXPORT_LABEL = "acq/closed"

SEED = 99
SPLIT_WEIGHTS = (0.7, 0.3)
MAX_DEPTH = 5
MAX_BINS = 32
MAX_ITER = 10


@dataclass(frozen=True)
class ModelSpec:
    """Training columns, split settings and hyperparameters. The defaults describe the company table.

    Rows with the same ``key`` stay on the same side of the train/test split; without a key, rows are assigned independently.
    """

    key: str | None = "startup_id"
    label: str = LABEL
    features: tuple[str, ...] = FEATURES
    weights: tuple[float, float] = SPLIT_WEIGHTS
    seed: int = SEED
    max_depth: int = MAX_DEPTH
    max_bins: int = MAX_BINS
    max_iter: int = MAX_ITER


COMPANY_SPEC = ModelSpec()
