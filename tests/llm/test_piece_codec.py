"""The vectorised sentencepiece codec against the sentencepiece library itself."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from orderlake.llm import piece_codec
from orderlake.llm import text as tx
from tests.llm.helpers import ODD_TEXTS, frame, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def mismatches(library, texts):
    codec = piece_codec.load_codec(MODEL)
    ids, counts = codec.encode(*tx.buffers(pa.array(texts, pa.string())))
    ends = counts.cumsum().tolist()
    found = [ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends)]
    wanted = library.encode([text or "" for text in texts])
    decoded = [text.decode() for text in codec.decode(ids, counts)]
    return [text for text, x, y, back in zip(texts, found, wanted, decoded) if x != y or back != library.decode(y)]


def test_odd_texts(library):
    runs = [end.join(["", " " * n, ""]) for n in range(1, 90) for end in ("", "x", "\n")]
    odd = ["▁▁ ▁", "<s>x</s><unk>", "<0x41>", "==" * 400, "ab" * 300, "\x00", "ﬁ　x", "😀😀 x", "1234567", "ा"]
    assert not mismatches(library, ODD_TEXTS + runs + odd)


@pytest.mark.parametrize("parts", [
    "abcdeinorst e", ["=", "==", "-", "--", " ", "  ", "(", "\n", "\t", "/", "#", "_", "aba", "ab", "0"], None])
def test_random_texts(library, parts):
    rng = random.Random(3)
    parts = parts or [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 80))) for _ in range(5000)]
    assert not mismatches(library, texts)


def test_round_trip_and_digests(spark, library):
    texts = ODD_TEXTS + [" ".join(prose(random.Random(5), 300))] * 2
    docs = frame(spark, texts, ids="mine", n_tokens=1).repartition(3)
    encoded = piece_codec.encoded_documents(docs)
    back = dict(map(tuple, piece_codec.decoded_documents(encoded).collect()))
    assert back == {i: text or "" for i, text in enumerate(texts)}
    for row in piece_codec.encoding_digests(docs).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_codec.encoding_digests(docs.limit(0)).count() == 0
