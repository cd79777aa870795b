"""Pseudonymized copies of the raw inputs."""

import hashlib
import hmac

from salesmart.operators.privacy import pseudonym
from salesmart.plans import jobs
from salesmart.plans.pseudonyms import EVENT_COLUMNS, pseudonymize
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.readers import RawSources
from salesmart.sources.storage import RunFolder, new_run_dir
from tests.helpers import assert_same_rows, spark_rows

SECRET = b"made up for the test"


def test_pseudonym_is_a_keyed_digest(spark):
    values = ["5000001", " 5000001", "Zoë@example.com", "", " ", " ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for secret in (SECRET, b"long" * 40):
        expected = [
            v if v is None or not v.strip() else hmac.new(secret, f"email:{v}".encode(), hashlib.sha256).hexdigest()
            for v in values
        ]
        assert [r[0] for r in df.select(pseudonym("v", "email", secret)).collect()] == expected


def test_copy_gives_the_same_mart_and_no_personal_data(spark, odd_dir):
    jobs.prepare_session(spark)
    sources = RawSources.from_dir(spark, odd_dir)
    out = new_run_dir(spark, "test-copy")
    pseudonymize(sources, SECRET).write(out)
    copy = RawSources.from_dir(spark, out)
    mart = lambda inputs: spark_rows(Warehouse(spark, inputs, materialize=RunFolder(spark, "test")).mart_sales_report)
    assert_same_rows(mart(copy), mart(sources))
    for name in ("products", "url_currency", "exchange_rates"):
        assert_same_rows(spark_rows(getattr(copy, name)), spark_rows(getattr(sources, name)), label=name)
    others = [c for c in sources.events.columns if c not in EVENT_COLUMNS]
    assert_same_rows(spark_rows(copy.events, others), spark_rows(sources.events, others), label="events")
    for column in EVENT_COLUMNS:
        values = lambda df: {r[0] for r in df.select(column).distinct().collect()}
        before, after = values(sources.events), values(copy.events)
        assert len(before) == len(after)
        assert all(v is None or not v.strip() for v in before & after), column
    placed = lambda inputs: inputs.events.join(inputs.ip_locations, "ip", "left_semi").count()
    assert placed(copy) == placed(sources) > 0
