"""Merchant categories, amount buckets and the night window."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five category groups and the raw spend categories each one covers.
CATEGORY_GROUPS = {
    "food": ["food_dining", "grocery_pos", "grocery_net"],
    "travel": ["travel", "gas_transport"],
    "retail": ["shopping_pos", "shopping_net", "misc_pos", "misc_net", "home", "kids_pets"],
    "healthcare": ["personal_care", "health_fitness"],
    "entertainment": ["entertainment"],
}

# Substring replacements of the older outside-data scorer, applied in this order.
CATEGORY_SUBSTRING_REPLACEMENTS = [
    ("misc_pos", "retail"), ("misc_net", "retail"), ("shopping_pos", "retail"),
    ("shopping_net", "retail"), ("gas_transport", "travel"), ("grocery_pos", "food"),
    ("grocery_net", "food"),
]

# Amount buckets: upper bounds (exclusive) and names, in order.
AMOUNT_BUCKETS = [(100.0, "Low"), (500.0, "Medium"), (2000.0, "High")]
TOP_AMOUNT_BUCKET = "Very High"
AMOUNT_BUCKET_ORDER = ["Low", "Medium", "High", "Very High"]

# Night is 22:00 through 05:59.
NIGHT_START_HOUR, NIGHT_END_HOUR = 22, 5

# Defaults for missing card categoricals.
CARD_CATEGORICAL_DEFAULTS = {"category": "misc_net", "gender": "M", "state": "XX"}


def _category_map() -> Column:
    pairs = []
    for group, members in CATEGORY_GROUPS.items():
        for raw in members:
            pairs += [F.lit(raw), F.lit(group)]
    return F.create_map(*pairs)


def group_category(raw: Column) -> Column:
    """Trimmed, lower-cased category mapped to its group; other values kept; null stays null."""
    key = F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))
    return F.coalesce(F.try_element_at(_category_map(), key), key)


def replace_category_substrings(raw: Column) -> Column:
    """Lower-case, then the ordered substring replacements; null stays null."""
    out = F.lower(raw)
    for old, new in CATEGORY_SUBSTRING_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def amount_bucket(amount: Column) -> Column:
    """< 100 Low, < 500 Medium, < 2000 High, else Very High; null stays null."""
    expr = None
    for bound, name in AMOUNT_BUCKETS:
        expr = F.when(amount < bound, name) if expr is None else expr.when(amount < bound, name)
    return expr.when(amount.isNotNull(), TOP_AMOUNT_BUCKET)


def is_night_hour(hour: Column) -> Column:
    """True for hours 22-23 and 0-5; null hour gives null."""
    return (hour >= NIGHT_START_HOUR) | (hour <= NIGHT_END_HOUR)


# Amount above which the rule flags any transaction, and the categories it always flags.
RULE_AMOUNT_LIMIT = 3000.0
RULE_CATEGORIES = ["electronics", "travel"]


def rule_flag(amount: Column, category: Column) -> Column:
    """The amount-or-category rule: amount > 3000 or category electronics / travel.

    A null amount never trips the amount test and a null category never matches, so the
    result is never null.
    """
    by_amount = F.coalesce(amount > RULE_AMOUNT_LIMIT, F.lit(False))
    by_category = F.coalesce(category.isin(RULE_CATEGORIES), F.lit(False))
    return by_amount | by_category
