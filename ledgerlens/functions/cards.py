"""Payment-method and card labels used to group charges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def method_type(pmd: str = "payment_method_details") -> Column:
    """The stored payment method type; NULL when the struct or its type is NULL."""
    return F.col(pmd).getField("type")


def card_field(field: str, pmd: str = "payment_method_details") -> Column:
    return F.col(pmd).getField("card").getField(field)


def card_brand_or_unknown(pmd: str = "payment_method_details") -> Column:
    return F.coalesce(card_field("brand", pmd), F.lit(UNKNOWN))


def funding_or_blank(pmd: str = "payment_method_details") -> Column:
    return F.coalesce(card_field("funding", pmd), F.lit(""))


def is_card(pmd: str = "payment_method_details") -> Column:
    return method_type(pmd) == F.lit("card")


def settlement_country(currency: Column) -> Column:
    """Upper-cased first two letters of a currency code: 'eur' gives 'EU'."""
    return F.upper(F.substring(currency, 1, 2))


def card_origin(country: Column, currency: Column, with_country: bool = True) -> Column:
    """'unknown' without a card country; 'domestic' when the country matches the
    settlement currency's first two letters; otherwise 'international (XX)', or plain
    'international' when ``with_country`` is false.

    This mirrors the fee reports' definition: a German card settled in euros compares
    'DE' with 'EU' and is international, and a known country with NULL currency is too.
    """
    same = country == settlement_country(currency)
    foreign = (F.concat(F.lit("international ("), country, F.lit(")"))
               if with_country else F.lit("international"))
    return (F.when(country.isNull(), F.lit(UNKNOWN))
            .when(F.coalesce(same, F.lit(False)), F.lit("domestic"))
            .otherwise(foreign))
