import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import get_query_plan, track_shuffle_rows
from tideline.llm.class_lm import Tokens, fit_class_model, score_texts

# A synthetic grammar that cycles through these word classes in order.
WORD_CLASSES = [
    [f"{stem}{n}" for n in range(6)] for stem in ("the", "big", "cat", "sees")
]


def generate_sentences(seed):
    rng = Random(seed)
    return " ".join(rng.choice(words) for _ in range(12) for words in WORD_CLASSES)


def tokenize(text):
    return [*split_words(ascii_lower(text)), ""]


def get_token_classes(model, text):
    class_by_word = dict(
        zip(
            model.lexicon.words.to_pylist(), model.lexicon_classes.tolist(), strict=True
        )
    )
    class_by_word.update(model.rare_words.dropna().select("word", "class").collect())
    tokens = Tokens(pa.array([text or ""]))
    pool_classes = model.clustering.pool_classes
    classes = np.array(
        [class_by_word.get(word, -1) for word in tokens.words.to_pylist()]
    )
    return np.where(
        classes < 0, pool_classes[tokens.pools(len(pool_classes))], classes
    )[tokens.kinds].tolist()


def test_exchange_clustering_learns_grammar_and_beats_unigrams_on_held_out_text():
    model = fit_class_model(
        make_documents_df((n, generate_sentences(n)) for n in range(60)),
        classes=8,
        pools=4,
    )
    learned_classes = [
        set(get_token_classes(model, " ".join(words))[:-1]) for words in WORD_CLASSES
    ]
    assert sum(map(len, learned_classes)) == len(set().union(*learned_classes))
    for row in score_texts(
        make_documents_df([(1, generate_sentences(100)), (2, generate_sentences(101))]),
        model,
    ).collect():
        assert row.perplexity < 7 < 20 < 10 ** (-row.unigram_score / row.n_tokens)


@pytest.mark.parametrize("lexicon_words", [10, 250_000])
def test_large_vocabulary_with_shared_suffix_is_clustered_by_context(
    lexicon_words, monkeypatch
):
    monkeypatch.setattr("tideline.llm.class_lm.BLOCK_TOKENS", 60_000, raising=False)
    nouns, verbs = ([f"{stem}{n}ing" for n in range(3000)] for stem in ("cat", "sees"))
    texts = [f"the {noun} is {verb}" for noun, verb in zip(nouns, verbs, strict=True)]
    model = fit_class_model(
        make_documents_df(enumerate(texts * 10)), 8, lexicon_words=lexicon_words
    )
    noun_classes, verb_classes = (
        set(get_token_classes(model, " ".join(words))[:-1]) for words in (nouns, verbs)
    )
    assert noun_classes.isdisjoint(verb_classes)
    docs_df = make_documents_df(
        [(1, "the cat7ing is sees9ing"), (2, "the sees9ing is cat7ing")]
    )
    grammatical, swapped = sorted(score_texts(docs_df, model).collect())
    assert grammatical.score > swapped.score + 5


def test_block_shuffle_is_bounded_and_parallelism_does_not_change_classes_or_counts(
    spark, monkeypatch
):
    monkeypatch.setattr("tideline.llm.class_lm.BLOCK_TOKENS", 250)
    texts = [generate_text(n, 200, ("ta", "ne", "ro")) for n in range(30)]
    num_blocks = 24
    class_sequences = []
    for parallelism in (1, 5):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        with track_shuffle_rows(spark) as get_shuffle_rows:
            model = fit_class_model(
                make_documents_df(enumerate(texts)), 6, sweeps=2, lexicon_words=20
            )
        assert get_shuffle_rows() < 2 * num_blocks**2
        class_sequences.append(get_token_classes(model, " ".join(texts))[:-1])
    assert class_sequences[0] == class_sequences[1]

    classes = np.pad(np.reshape(class_sequences[0], (30, 200)), [(0, 0), (1, 1)])
    transition_counts = np.zeros((6, 6))
    np.add.at(transition_counts, (classes[:, :-1], classes[:, 1:]), 1)
    assert model.clustering.transitions.tolist() == transition_counts.tolist()


def test_scores_match_reference_when_most_words_are_looked_up_by_join():
    training_rows = [(n, generate_sentences(n)) for n in range(9)] + EDGE_CASE_ROWS
    model = fit_class_model(
        make_documents_df(training_rows), 5, pools=8, sweeps=2, lexicon_words=200
    )
    assert len(model.lexicon.words) <= 201 < model.rare_words.count()

    token_counts = Counter()
    transition_counts = np.zeros((5, 5))
    class_word_pairs = set()
    for _, text in training_rows:
        classes = get_token_classes(model, text)
        token_counts.update(tokenize(text))
        class_word_pairs.update(zip(classes, tokenize(text), strict=True))
        np.add.at(transition_counts, ([0, *classes[:-1]], classes), 1)
    total = token_counts.total()
    class_counts = transition_counts.sum(axis=1)
    vocab_sizes = Counter(c for c, _ in class_word_pairs)
    transition_probs = (transition_counts + 5 * (class_counts + 1) / (total + 5)) / (
        class_counts + 5
    )[:, None]
    assert model.tokens == total
    assert transition_probs.sum(axis=1) == pytest.approx(1)

    rows = [*training_rows, (50, "THE1 unseen Ünï " + "z" * 49_999)]
    scored_rows = score_texts(
        make_documents_df(rows), model, keep=["text", "score", "_row"]
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        tokens, classes = tokenize(row.text), get_token_classes(model, row.text)
        word_term = sum(math.log10(token_counts[token] + 0.1) for token in tokens)
        class_term = sum(
            math.log10(class_counts[c] + 0.1 * (vocab_sizes[c] + 1)) for c in classes
        )
        transition_term = np.log10(transition_probs[[0, *classes[:-1]], classes]).sum()
        unigram_score = word_term - len(tokens) * math.log10(
            total + 0.1 * (len(token_counts) + 1)
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in token_counts for t in tokens),
        )
        assert (row.unigram_score, row.score) == pytest.approx(
            (unigram_score, word_term - class_term + transition_term)
        )


def test_scoring_salts_skewed_rare_and_unseen_words():
    model = fit_class_model(
        make_documents_df([(1, "a a a a rare")]), 2, pools=2, sweeps=0, lexicon_words=1
    )
    scored_df = score_texts(
        make_documents_df((n, "rare unseen " * n) for n in range(30)), model
    )
    assert "_salt" in get_query_plan(scored_df)
    rows = sorted(scored_df.collect())
    assert [row.n_known for row in rows] == list(range(1, 31))
    total = 6 + 0.1 * (3 + 1)
    for n, row in enumerate(rows):
        expected = n * math.log10(1.1 * 0.1 / total**2) + math.log10(1.1 / total)
        assert row.unigram_score == pytest.approx(expected)


def test_empty_tables():
    model = fit_class_model(make_documents_df([]))
    (row,) = score_texts(make_documents_df([(1, "a b")]), model).collect()
    assert (model.tokens, row.n_tokens, row.n_known) == (0, 3, 0)
    assert math.isfinite(row.score)
    assert score_texts(make_documents_df([]), model).collect() == []
