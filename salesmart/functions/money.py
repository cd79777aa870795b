"""Price and currency cleaning rules.

Cart prices arrive as locale-formatted text and currencies as the symbol shown
on the page.  These expressions turn them into a decimal local price and an
ISO 4217 code with built-in Spark functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.text import as_column, utrim

PRICE_TYPE = DecimalType(18, 2)

YEN_SIGN = "\uffe5"
ARABIC_DECIMAL_SEPARATOR = "\u066b"

# Price formats, tried in this order on the trimmed text; the first that applies wins.
YEN_GROUPED = r"^[0-9]{1,3}(,[0-9]{3})+(\.00)?\z"  # 12,300 or 12,300.00 with the yen sign
ARABIC_SUFFIX = ARABIC_DECIMAL_SEPARATOR + r"[0-9]{2}\z"  # 61, U+066B, 50
SWISS_GROUPED = r"^[0-9]{1,3}('[0-9]{3})+\.[0-9]{2}\z"  # 1'234.50
COMMA_DECIMAL_SUFFIX = r",[0-9]{2}\z"  # 1.234,50 and 1234,50
POINT_DECIMAL_SUFFIX = r"\.[0-9]{2}\z"  # 1,234.50 and -5.00

# Currency symbol to ISO 4217 code, matched exactly on the trimmed symbol.
SYMBOL_CODES = {
    "€": "EUR",
    "£": "GBP",
    "₺": "TRY",
    "₱": "PHP",
    "₫": "VND",
    "₹": "INR",
    "₲": "PYG",
    "R$": "BRL",
    "zł": "PLN",
    "Kč": "CZK",
    "Ft": "HUF",
    "лв.": "BGN",
    "kn": "HRK",
    "Lei": "MDL",
    "CHF": "CHF",
    "RON": "RON",
    "AED": "AED",
    "ZAR": "ZAR",
    "CLP": "CLP",
    "UYU": "UYU",
    "SGD $": "SGD",
    "CAD $": "CAD",
    "NZD $": "NZD",
    "MXN $": "MXN",
    "USD $": "USD",
    "COP $": "COP",
    "HKD $": "HKD",
    "DOP $": "DOP",
    "AU $": "AUD",
    "CRC ₡": "CRC",
    "GTQ Q": "GTQ",
    "PEN S/.": "PEN",
    "BOB Bs": "BOB",
}

# Symbols shared by several currencies, resolved by text the lower-cased page URL
# contains, in this order: (symbol, URL text, code).  `{shop}` is the retailer's
# storefront name.  The Kuwaiti dinar sign ends in a right-to-left mark (U+200F).
URL_RULES = (
    ("kr", "{shop}.se", "SEK"),
    ("kr", "{shop}.dk", "DKK"),
    ("kr", "{shop}.no", "NOK"),
    ("$", "/glus/", "USD"),
    ("$", "{shop}.com/", "USD"),
    ("$", "{shop}.com.ar", "ARS"),
    ("$", "{shop}.hk", "HKD"),
    ("\uffe5", "{shop}.jp", "JPY"),
    ("\uffe5", "{shop}.cn", "CNY"),
    ("din.", "{shop}.rs", "RSD"),
    ("\u062f.\u0643.\u200f", "{shop}.com.kw", "KWD"),
)

DEFAULT_SHOP = "example"

# English names of the currencies that can occur on sales lines.
CURRENCY_NAMES = {
    "EUR": "Euro",
    "GBP": "British Pound",
    "USD": "US Dollar",
    "SEK": "Swedish Krona",
    "DKK": "Danish Krone",
    "NOK": "Norwegian Krone",
    "AUD": "Australian Dollar",
    "CAD": "Canadian Dollar",
    "CHF": "Swiss Franc",
    "CZK": "Czech Koruna",
    "HUF": "Hungarian Forint",
    "PLN": "Polish Zloty",
    "MXN": "Mexican Peso",
    "SGD": "Singapore Dollar",
    "NZD": "New Zealand Dollar",
    "BRL": "Brazilian Real",
    "VND": "Vietnamese Dong",
    "BGN": "Bulgarian Lev",
    "RON": "Romanian Leu",
    "AED": "UAE Dirham",
    "ZAR": "South African Rand",
    "HRK": "Croatian Kuna",
    "CLP": "Chilean Peso",
    "COP": "Colombian Peso",
    "CRC": "Costa Rican Colon",
    "DOP": "Dominican Peso",
    "GTQ": "Guatemalan Quetzal",
    "HKD": "Hong Kong Dollar",
    "KWD": "Kuwaiti Dinar",
    "MDL": "Moldovan Leu",
    "PEN": "Peruvian Sol",
    "UYU": "Uruguayan Peso",
    "BOB": "Bolivian Boliviano",
    "ARS": "Argentine Peso",
    "CNY": "Chinese Yuan",
    "INR": "Indian Rupee",
    "JPY": "Japanese Yen",
    "PHP": "Philippine Peso",
    "PYG": "Paraguayan Guarani",
    "RSD": "Serbian Dinar",
    "TRY": "Turkish Lira",
}

UNDEFINED = "Undefined"


def _literal_map(mapping: dict[str, str]) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def price_text_normalized(text: Column | str, symbol: Column | str) -> Column:
    """Price text rewritten to plain decimal notation by the first format that applies; NULL if none."""
    t = utrim(text)
    symbol = as_column(symbol)
    return (
        F.when(
            (symbol == YEN_SIGN) & t.rlike(YEN_GROUPED),
            F.regexp_replace(F.translate(t, ",", ""), r"\.00\z", ""),
        )
        .when(t.rlike(ARABIC_SUFFIX), F.translate(t, ARABIC_DECIMAL_SEPARATOR, "."))
        .when(t.rlike(SWISS_GROUPED), F.translate(t, "'", ""))
        .when(t.rlike(COMMA_DECIMAL_SUFFIX), F.translate(F.translate(t, ".", ""), ",", "."))
        .when(t.rlike(POINT_DECIMAL_SUFFIX), F.translate(t, ",", ""))
    )


def parse_price(text: Column | str, symbol: Column | str, strict: bool = False) -> Column:
    """Decimal local price of locale-formatted text.

    Text that no format accepts gives NULL.  Text a format accepts but that is
    still not a number (such as '1 234,50') also gives NULL, unless `strict` is
    set, in which case the query fails on it.
    """
    normalized = price_text_normalized(text, symbol)
    return normalized.cast(PRICE_TYPE) if strict else normalized.try_cast(PRICE_TYPE)


def resolve_currency_code(symbol: Column | str, url: Column | str, shop: str = DEFAULT_SHOP) -> Column:
    """ISO code of a trimmed currency symbol, using the page URL for shared symbols; else NULL."""
    symbol = as_column(symbol)
    lowered_url = F.lower(as_column(url))
    by_url = None
    for sym, text, code in URL_RULES:
        cond = (symbol == sym) & lowered_url.contains(text.format(shop=shop))
        by_url = F.when(cond, F.lit(code)) if by_url is None else by_url.when(cond, F.lit(code))
    return F.coalesce(F.try_element_at(_literal_map(SYMBOL_CODES), symbol), by_url)


def currency_name(code: Column | str) -> Column:
    """English name of an ISO code, or 'Undefined'."""
    return F.coalesce(F.try_element_at(_literal_map(CURRENCY_NAMES), as_column(code)), F.lit(UNDEFINED))
