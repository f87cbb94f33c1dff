"""Token ids of texts with very long white space."""

import numpy as np
import pytest

from lofspark.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return packing._vocabulary(None)


@pytest.mark.parametrize("text", ["a{}b", "{}", "a{}", "{}\tb  c", "{}<|endoftext|>{}é", "x{}\x1c{}'s"])
@pytest.mark.parametrize("space", [" ", "\n", "　"])
def test_runs_cut_out_of_a_text_leave_its_ids_as_they_are(vocabulary, monkeypatch, text, space):
    text = text.replace("{}", space * 50)
    whole = packing.token_ids(text, vocabulary)
    monkeypatch.setattr(packing, "LONG_RUN", 20)
    monkeypatch.setattr(packing, "_LONG_RUNS", packing.re.compile(packing._LONG_RUNS.pattern.replace("100000", "20")))
    assert len(list(packing._runs(text))) > 1
    assert packing.token_ids(text, vocabulary) == whole


def test_a_million_spaces(vocabulary):
    ids = np.frombuffer(packing.token_ids("a" + " " * 1_000_000 + "b", vocabulary), "<i4")
    one_space, first, last = (np.frombuffer(packing.token_ids(t, vocabulary), "<i4") for t in (" ", "a", " b"))
    assert np.array_equal(ids, np.concatenate([first, np.repeat(one_space, 999_999), last]))  # spaces aren't merged in this vocabulary
