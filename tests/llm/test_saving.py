from dataclasses import astuple

import numpy as np
import pytest

from skytally.llm.factorization import FactorizationMachine
from skytally.llm.lattice import SubwordModel, score_by_lattice
from skytally.llm.main_text import prior_model
from skytally.llm.saving import load_model, save_model
from skytally.llm.toxicity import ToxicityModel
from tests.llm import corpus


def test_each_model_round_trips_and_overwrites_previous_save(spark, tmp_path):
    fm = FactorizationMachine(
        np.array([-np.inf]), np.ones(2), np.eye(2, 3, dtype=np.float32)
    )
    toxicity_model = ToxicityModel(np.array([7, 1 << 39]), np.array([0.5, 1]), fm)
    subword_model = SubwordModel.of({b" ba": 3.0, b"de": 1.0})
    path = str(tmp_path / "model")
    for model in (toxicity_model, prior_model(), subword_model):
        save_model(spark, model, path)
        loaded = load_model(spark, type(model), path)
        np.testing.assert_equal(astuple(loaded), astuple(model))

    docs = corpus.documents(spark, ["bade fi", None]).coalesce(1)
    assert (
        score_by_lattice(docs, loaded).collect()
        == score_by_lattice(docs, subword_model).collect()
    )
    with pytest.raises(ValueError, match="holds no ToxicityModel"):
        load_model(spark, ToxicityModel, path)
