"""Column functions: pure built-in expressions, evaluated inside codegen."""

from pricetrail.functions.fields import (card_seq, format_money,
                                         format_percent, make_of, model_of,
                                         parse_price, percent_change,
                                         positional_location,
                                         positional_mileage, positional_year,
                                         resolve_url, scanned_location,
                                         scanned_year, strip_ws, utc_date,
                                         week_start)

__all__ = ["card_seq", "format_money", "format_percent", "make_of",
           "model_of", "parse_price", "percent_change",
           "positional_location", "positional_mileage", "positional_year",
           "resolve_url", "scanned_location", "scanned_year", "strip_ws",
           "utc_date", "week_start"]
