"""A trained text classifier that is serialized and sent to executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from readflow.llm.kernels.attention import Network
from readflow.llm.kernels.passages import passage_features


class Classifier(NamedTuple):
    network: Network
    passage_words: int

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's score and per-passage attention weights."""
        features, offsets = passage_features(texts, self.passage_words)
        result = self.network.forward(features, offsets)
        attention = pa.ListArray.from_arrays(
            offsets.astype(np.int32), result.attention.astype(np.float32)
        )
        # Round so scores don't depend on batching: the low-order bits of a matrix product vary with batch shape.
        return pa.StructArray.from_arrays(
            [result.probability.round(9), attention], ["score", "attention"]
        )
