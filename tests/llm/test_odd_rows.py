"""Every operator takes odd rows, empty tables and clashing column names, and returns each row once."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tidepool.llm import (fourier_classifier, line_crf,
                          private_data)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
LINES = line_crf.LineField.fit_documents([], np.zeros(0, int))
NO_MODEL = fourier_classifier.Model(np.zeros(0), np.zeros(0))
SPANS = private_data.SpanField(np.zeros((4, private_data.FEATURES)) - 1)


def test_batches_without_findings_have_the_same_types(spark):
    """One row a batch: nulls and texts without personal data beside one with some. The address is made up."""
    docs = spark.createDataFrame([(None,), ("",), ("nothing",), ("mail a.b@example.com",), (None,)], "text string").coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    field = private_data.fit_span_field(docs)
    masked = [r.text for r in private_data.mask_private_data(docs, field).collect()]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert masked == [None, "", "nothing", "mail [email]", None]
