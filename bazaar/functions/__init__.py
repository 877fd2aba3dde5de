"""Column-level helpers; everything here compiles to built-in Spark expressions."""

from bazaar.functions.codes import (FAILED_STATE, MODERATION_STATUS, PRODUCT_STATE,
                                    VALIDATION_STATE, translate_codes, yes_no)
from bazaar.functions.json import is_json_array, is_json_object, parse_array, parse_object
from bazaar.functions.numbers import (blank_or_number, clamp, is_plain_unsigned, money_unreadable,
                                      parse_money, parse_number, parse_sku, parse_whole,
                                      plain_unsigned_double, round_half_up)
from bazaar.functions.text import (blank_to_null, first_token, is_blank, normalize_id,
                                   percent_label, starts_with_ci, strip)
from bazaar.functions.time import parse_day, strip_timezone, truncate_to_seconds

__all__ = [
    "FAILED_STATE", "MODERATION_STATUS", "PRODUCT_STATE", "VALIDATION_STATE",
    "blank_or_number", "blank_to_null", "clamp", "first_token", "is_blank",
    "is_json_array", "is_json_object", "is_plain_unsigned", "money_unreadable",
    "normalize_id", "parse_array", "parse_day", "parse_money", "parse_number",
    "parse_object", "parse_sku", "parse_whole", "percent_label", "plain_unsigned_double",
    "round_half_up", "starts_with_ci", "strip", "strip_timezone", "translate_codes",
    "truncate_to_seconds", "yes_no",
]
