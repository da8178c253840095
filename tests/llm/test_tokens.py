"""Token ids of texts whose words, punctuation and white space are easy to cut wrongly."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm.tokens import WordTokenizer

# Made up for the test.
TEXTS = [
    "",
    "  \n\n x  ",
    "ΑΣ ΣΑΣ. İstanbul's don't-do <|endoftext|> ≮ x≠ 1,000.5 a_b _a_",
    "'s.'t 'S x''s",
    "…. —. a—.b ...\n.a ½.²,x",
    "\x1c a.b",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    model = Tokenizer.from_file(path)
    want = [model.encode(t, add_special_tokens=False).ids for t in TEXTS]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordTokenizer(path).encode(TEXTS)] == want
