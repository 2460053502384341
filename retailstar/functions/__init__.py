"""Column → Column building blocks: text cleaning, calendar parts, money
arithmetic, statistics and the shop's banding rules. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from retailstar.functions.text import title_case, trim_spaces
from retailstar.functions.money import money, to_money, round_half_up, safe_ratio
from retailstar.functions.stats import safe_corr
from retailstar.functions import rules

__all__ = ["title_case", "trim_spaces", "money", "to_money", "round_half_up", "safe_ratio",
           "safe_corr", "rules"]
