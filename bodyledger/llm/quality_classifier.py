"""Text quality by compression: which of two zstandard dictionaries shortens a text more.

One dictionary is built from texts labelled good, one from texts labelled bad.
The difference of a text's compressed sizes, divided by their sum, and how well
it compresses at all are calibrated to a probability on labelled texts that
neither dictionary has seen.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from bodyledger.llm.columns import annotate, struct_of
from bodyledger.llm.samples import fit_logistic, labelled_texts, logistic

#: Bytes that are compressed at a time, so that the dictionary counts in every part of a long text.
CHUNK = 4096
DICTIONARY_BYTES = 64 << 10
SCORE = struct_of(score=DoubleType())


def dictionary(texts: list[bytes]) -> bytes:
    """A dictionary built from texts; from the joined texts themselves where they are too few to train on."""
    chunks = [t[i : i + CHUNK] for t in texts for i in range(0, len(t), CHUNK)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, chunks).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(chunks)[-DICTIONARY_BYTES:] or b"        "


class Compressors:
    """Compressed sizes of texts under the dictionaries of good and bad texts."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.each = []
        for data in (good, bad):
            made = zstandard.ZstdCompressionDict(data)
            made.precompute_compress(level=3)
            self.each.append(zstandard.ZstdCompressor(dict_data=made, write_content_size=False, write_dict_id=False))

    def features(self, text: bytes) -> tuple[float, float, float, float]:
        """A constant, the normalised size difference, the share of bytes left, and both multiplied."""
        good, bad = (sum(len(c.compress(text[i : i + CHUNK])) for i in range(0, len(text), CHUNK)) for c in self.each)
        difference, left = (bad - good) / max(1, bad + good), good / max(1, len(text))
        return 1.0, 10 * difference, left, 10 * difference * left


_BUILT: dict[str, Compressors] = {}


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = 4000, text: str = "text",
                  into: str = "quality", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column holding the ``score`` of each text: the chance that it is labelled 1.

    ``labels`` has the doc_id and label of documents in ``docs`` (1 good, 0 bad; others are ignored).
    The model is fitted on about ``per_label`` rows of each label, half for the
    dictionaries and half for the calibration; whole texts are scored. Null
    texts count as empty. Without rows of both labels every score is 0.5. A
    column named ``into`` is replaced.
    """
    rows = sorted((r.label, r.doc_id, r.text.encode()) for r in labelled_texts(docs, labels, per_label, text).collect())
    good, bad = ([r[2] for r in rows if r[0] == label] for label in (1, 0))
    shared = docs.sparkSession.sparkContext.broadcast((dictionary(good[::2]), dictionary(bad[::2])))
    weights = np.zeros(4)
    if good and bad:
        compressors = Compressors(*shared.value)
        unseen = [(t, y) for texts, y in ((good, 1), (bad, 0)) for t in texts[1::2] or texts]
        weights = fit_logistic(np.array([compressors.features(t) for t, _ in unseen]), np.array([y for _, y in unseen]))
    key = uuid4().hex

    def read(texts: pa.Array) -> dict[str, pa.Array]:
        if key not in _BUILT:
            _BUILT.clear()
            _BUILT[key] = Compressors(*shared.value)
        features = [_BUILT[key].features(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
        return {"score": pa.array(logistic(np.array(features).reshape(-1, 4) @ weights))}

    return annotate(docs, read, SCORE, into, text, keep, kind="binary")
