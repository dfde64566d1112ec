"""A stream that stops and resumes between arrivals ends with the sums of the batch ingest."""

import tempfile

import pytest
from compare import diff

from medsupply.plans import queries
from medsupply.streaming.prescribing import stream_deliveries


@pytest.mark.parametrize("waves", [1, 3])
def test_stream_after_restarts_equals_batch_ingest(spark, odd_dir, waves):
    got = stream_deliveries(spark, odd_dir, tempfile.mkdtemp(prefix="medsupply-stream-"), waves)
    assert diff(got.toPandas(), queries.ingest_prescribing(spark, odd_dir).toPandas()) is None
