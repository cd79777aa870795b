"""A copy of the raw inputs for test systems, without personal data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from salesmart.operators.privacy import pseudonym
from salesmart.sources.readers import RawSources

EVENT_COLUMNS = {"user_id_db": "account", "email_address": "email", "ip": "ip", "device_id": "device"}
"""Personal data of the events and its kind; values of one kind share their pseudonyms across tables."""


def pseudonymize(sources: RawSources, secret: bytes) -> RawSources:
    """The raw inputs with pseudonyms for accounts, emails, IP addresses and devices.

    All rows and all other values stay, so the same warehouse can be built
    from them.  The work is one projection per table, without a shuffle.
    """
    def hide(df: DataFrame, columns: dict[str, str]) -> DataFrame:
        return df.withColumns({c: pseudonym(c, kind, secret) for c, kind in columns.items()})

    return replace(sources, events=hide(sources.events, EVENT_COLUMNS), ip_locations=hide(sources.ip_locations, {"ip": "ip"}))
