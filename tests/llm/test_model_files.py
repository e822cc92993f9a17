"""Tests for lossless saving and loading of trained models."""

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm.common.batches import Texts
from moodmill.llm.filters.attention import AttentionNetwork
from moodmill.llm.filters.passages import passage_bags
from moodmill.llm.filters.secret_examples import generate_synthetic_examples
from moodmill.llm.filters.secret_scan import fit_tagger
from moodmill.llm.model_files import load_model, save_model
from moodmill.llm.pages.extraction import general_extractor
from tests.llm.support import prose


def test_each_model_type_round_trips_exactly(spark, tmp_path):
    bags = passage_bags(Texts.of(pa.array([prose(60, 1), "$$ " * 60])))
    network = AttentionNetwork.fit(bags, np.array([1.0, 0.0]), steps=5, seed=0)
    tagger = fit_tagger(list(generate_synthetic_examples([prose(100, 1)], 20, seed=0)))
    for model in (network, tagger, general_extractor()):
        path = f"{tmp_path}/{type(model).__name__}.npz"
        save_model(spark, model, path)
        for loaded, saved in zip(
            load_model(spark, type(model), path), model, strict=True
        ):
            np.testing.assert_array_equal(loaded, saved, strict=True)


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    path = f"{tmp_path}/extractor.npz"
    save_model(spark, general_extractor(), path)
    with pytest.raises(FileExistsError):
        save_model(spark, general_extractor(), path)
    with pytest.raises(ValueError, match="holds no AttentionNetwork"):
        load_model(spark, AttentionNetwork, path)
