"""Compare token counts with those of the `tokenizers` library for the same unigram model."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from dealtrail.llm import queries
from dealtrail.llm.token_counts import PieceCounter, UnigramModel, count_tokens
from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return queries.load_default_vocabulary()


def compute_reference_token_counts(
    model: UnigramModel, texts: list[str | None], by_word: bool
) -> list[int]:
    max_score = max(model.scores.values())
    byte_pieces = [
        (f"<0x{byte:02X}>", max_score) for byte in range(256) if model.byte_fallback
    ]
    pieces = [("<unk>", max_score), *byte_pieces, *model.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, model.byte_fallback))
    if by_word:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex("▁*[^▁]+"), "isolated")
    normalize = sentencepiece.SentencePieceProcessor(
        model_proto=model.model_file
    ).normalize
    return [len(tokenizer.encode(normalize(text or ""))) for text in texts]


def test_sample_document_counts_match_reference(spark, sample_data, model):
    data_dir = sample_data / "sf0.001"
    rows = queries.token_counts(spark, str(data_dir)).orderBy("doc_id").collect()
    texts = (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert [row.n_tokens for row in rows] == compute_reference_token_counts(
        model, texts, by_word=True
    )


def test_unigram_model_file_counts_match_sentencepiece(sample_data, model, tmp_path):
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto()
    model_proto.ParseFromString(model.model_file)
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    for piece in model_proto.pieces:
        piece.score = model.scores.get(piece.piece, 0)
    (tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())

    texts = pq.read_table(sample_data / "sf0.001/documents.parquet")["text"].to_pylist()
    encoder = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    counter = PieceCounter(UnigramModel.load(tmp_path / "unigram.model"))
    assert list(map(counter.count, texts)) == list(
        map(len, encoder.encode(texts, num_threads=1))
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    scores=st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    byte_fallback=st.booleans(),
    texts=st.lists(st.text("aab é漢", max_size=30), min_size=10, max_size=30),
)
def test_ties_and_unknown_characters_match_reference(
    model, scores, byte_fallback, texts
):
    """Integer scores make most segmentations tie."""
    small_model = replace(model, scores=scores, byte_fallback=byte_fallback)
    counter = PieceCounter(small_model)
    assert list(map(counter.count, texts)) == compute_reference_token_counts(
        small_model, texts, by_word=False
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces(model):
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert PieceCounter(replace(model, scores=scores)).count("abc") == 3


def test_preserves_and_counts_edge_case_rows_without_shuffle(spark, model):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS), "n_tokens"),
        model,
    )
    rows = counts_df.collect()
    assert [row[:3] for row in rows] == EDGE_CASE_DOCUMENTS
    assert [row.n_tokens for row in rows] == compute_reference_token_counts(
        model, [row.text for row in rows], True
    )
    assert rows[0].n_tokens == rows[1].n_tokens == 0
    assert {row["a.b c"] for row in rows} == {"mine"}
    assert "Exchange" not in get_physical_plan(counts_df)
