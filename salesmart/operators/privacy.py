"""Column-level PII policy applied as a projection.

Masking here is a projection, not access control: it decides what a reader
of a derived table sees.  The policy is kept as data because Spark column
metadata does not survive derived columns.  Masking runs after every join
that needs the real values (the IP lookup joins on the address).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import is_blank, utrim

PII = "pii"

# Tagged columns per warehouse table.
PII_POLICY: dict[str, dict[str, str]] = {
    "stg_order_lines": {"email_address": PII, "ip_address": PII},
    "stg_dim_location": {"ip_address": PII},
    "dim_customer": {"email_address": PII},
    "fact_sales_order_detail": {"ip_address": PII},
}


def mask_columns(df: DataFrame, policy: dict[str, str], grants: frozenset[str] | set[str] = frozenset()) -> DataFrame:
    """NULL out every tagged column whose tag the reader was not granted; types stay the same."""
    hidden = {c for c, tag in policy.items() if tag not in grants and c in df.columns}
    if not hidden:
        return df
    types = dict(df.dtypes)
    return df.select(*[F.lit(None).cast(types[c]).alias(c) if c in hidden else F.col(c) for c in df.columns])


def drop_pii(df: DataFrame, policy: dict[str, str]) -> DataFrame:
    """Leave tagged columns out altogether, as the reporting mart does."""
    return df.drop(*[c for c in policy if c in df.columns])


def mask_table(df: DataFrame, table: str, grants: frozenset[str] | set[str] = frozenset()) -> DataFrame:
    return mask_columns(df, PII_POLICY.get(table, {}), grants)


def account_digest(account: Column | str) -> Column:
    """What is remembered of an erased account; white space around the id does not count, and a blank id has none."""
    trimmed = utrim(account)
    return F.when(trimmed != "", F.sha2(trimmed.cast("binary"), 256))


def pseudonym(value: Column | str, kind: str, secret: bytes) -> Column:
    """Keyed digest (HMAC-SHA-256, in hex) of the exact text; NULL and blank text stay as they are.

    Equal texts of one kind get equal pseudonyms.  Nobody can work out the
    pseudonym of a known text without the secret, which query plans and
    Spark's event log hold: keep these from readers of the pseudonyms.
    """
    text = F.col(value) if isinstance(value, str) else value
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{kind}:"), text), "UTF-8")
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
    return F.when(is_blank(text), text).otherwise(digest)


def hide_accounts(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """NULL the account id, email and IP address of staged lines by erased accounts.

    `erased` holds distinct values of `account_digest`.  The added column
    `erased` marks the lines, those marked earlier included.
    """
    before = F.col("erased") if "erased" in lines.columns else F.lit(False)
    marked = lines.join(erased.select("account_digest"), account_digest("user_id_db") == F.col("account_digest"), "left")
    marked = marked.withColumn("erased", before | F.col("account_digest").isNotNull()).drop("account_digest")
    return marked.withColumns({c: F.when(~F.col("erased"), F.col(c)) for c in ("user_id_db", "email_address", "ip_address")})
