"""Dense clusters of near-duplicate embeddings, whose links are counted without a pairwise search.

Any two vectors within half the threshold angle of the same centre are linked, so a ball of n
vectors accounts for n * (n - 1) / 2 links with only n comparisons. The result is correct for any
choice of centres; good ones remove the only part of the join that is quadratic in cluster size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from moodmill.llm.dedup.subspaces import unit_vectors

# Well above the floating-point error of a cosine, so no pair within a ball is borderline.
_MARGIN = 1e-9
_MIN_SAMPLED_VECTORS = 4


class DenseBalls(NamedTuple):
    """The label and unit centre of each ball, and the minimum cosine similarity for membership."""

    centres: list[tuple[str, np.ndarray]]
    min_cosine: float

    @classmethod
    def locate(
        cls,
        vectors: DataFrame,
        cosine_threshold: float,
        min_rows: int,
        sample_rows: int,
    ) -> "DenseBalls":
        """Fit balls to the clusters estimated from a sample to have at least `min_rows` vectors.

        `vectors` must have a unique `node`, a `label` and a finite, non-zero `vector`.
        """
        total_rows = vectors.count()
        samples_by_label_and_dims = defaultdict(list)
        if total_rows > min_rows:
            sample = vectors.orderBy(xxhash64("node")).limit(sample_rows).toArrow()
            for label, vector in zip(
                sample["label"].to_pylist(), sample["vector"], strict=True
            ):
                samples_by_label_and_dims[label, len(vector)].append(
                    vector.values.to_numpy()
                )
        min_cluster_size = max(
            _MIN_SAMPLED_VECTORS,
            min_rows * sample_rows / max(total_rows, sample_rows, 1),
        )
        centres = [
            (label, centre)
            for (label, _), rows in samples_by_label_and_dims.items()
            for centre in _group_means(
                unit_vectors(np.array(rows, float)), cosine_threshold, min_cluster_size
            )
        ]
        return cls(centres, math.sqrt((1 + cosine_threshold) / 2) + _MARGIN)

    def holding(self, unit_vecs: np.ndarray, labels: Sequence[str]) -> np.ndarray:
        """Return the 1-based id of the first ball containing each unit vector, or 0 if none does.

        All vectors must have the same dimension.
        """
        ball_ids = np.zeros(len(unit_vecs), np.int64)
        labels = np.array(labels, object)
        for ball_id, (label, centre) in enumerate(self.centres, 1):
            if len(centre) == unit_vecs.shape[1]:
                is_member = (labels == label) & (unit_vecs @ centre >= self.min_cosine)
                ball_ids[is_member & (ball_ids == 0)] = ball_id
        return ball_ids


def _group_means(
    unit_vecs: np.ndarray, cosine_threshold: float, min_cluster_size: float
) -> Iterator[np.ndarray]:
    """Cluster the vectors greedily and yield the normalized centroids.

    Each cluster is the unassigned vector of highest degree plus its unassigned neighbours. Stops
    once the next cluster would be smaller than `min_cluster_size`.
    """
    adjacency = unit_vecs @ unit_vecs.T >= cosine_threshold
    degrees = adjacency.sum(axis=1)
    unassigned = np.ones(len(unit_vecs), bool)
    while (degrees * unassigned).max() >= min_cluster_size:
        cluster = adjacency[(degrees * unassigned).argmax()] & unassigned
        if (direction := unit_vecs[cluster].sum(axis=0, keepdims=True)).any():
            yield unit_vectors(direction)[0]
        degrees -= adjacency[:, cluster].sum(axis=1)
        unassigned &= ~cluster
