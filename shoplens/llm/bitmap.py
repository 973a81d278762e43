"""An approximate set of 64-bit hashes in a fixed 8 MiB bitmap, which fits in every task regardless of cardinality."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS = 1 << 20


class HashBitmap:
    """Broadcast membership filter for a single-column DataFrame of hashes. Has false positives, no false negatives."""

    def __init__(self, hashes: DataFrame) -> None:
        words = (
            hashes.toDF("hash")
            .groupBy(F.shiftright("hash", 6).bitwiseAND(_WORDS - 1).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(_WORDS, np.int64)
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
        self._shared = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self._shared.value[hashes >> 6 & _WORDS - 1] >> (hashes & 63) & 1
        ).astype(bool)
