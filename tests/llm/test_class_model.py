import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from callgauge.llm import exchange
from callgauge.llm.class_model import fit_class_model
from callgauge.llm.queries import class_model_scores
from tests.llm.corpora import (
    make_documents_df,
    split_lowercase_words,
    with_clashing_columns,
)

END = None


def test_counts_are_exact_and_class_model_beats_unigram_baseline_on_held_out_docs(
    spark, corpus, corpus_dir
):
    tokens = {doc.doc_id: [*split_lowercase_words(doc.text), END] for doc in corpus}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    denominator = counts.total() + len(counts) + 1

    rows = class_model_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row.held_out == (row.doc_id in held_out)
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / denominator) for c in token_counts)
        )
    gains = [
        row.score - row.base_score for row in rows if row.held_out and row.n_known > 50
    ]
    assert np.mean(np.array(gains) > 0) > 0.9


def test_scores_match_formula_and_probabilities_sum_to_one_when_most_words_use_join_lookup(
    spark, corpus
):
    texts = [doc.text for doc in corpus[:60]]
    settings = {"common_share": 0.004, "broadcast_share": 0.002, "n_endings": 5}
    model = fit_class_model(
        make_documents_df(spark, enumerate(texts)), n_classes=6, sweeps=1, **settings
    )

    counts = Counter(
        token for text in texts for token in [*split_lowercase_words(text), END]
    )
    words = [*(counts.keys() - {END}), "unseen"]
    symbols, _ = model.lexicon.value.look_up(pa.array(words))
    oov_classes = {bucket: c for bucket, c in enumerate(model.classes[-5:])}
    class_by_token = {**dict(zip(words, model.classes[symbols])), END: 0, **oov_classes}
    class_counts, transitions = Counter(), Counter()
    for token in [*counts, *oov_classes]:
        class_counts[class_by_token[token]] += counts[token] + 0.5
    for text in texts:
        transitions.update(
            pairwise(
                class_by_token[token]
                for token in [END, *split_lowercase_words(text), END]
            )
        )

    def bigram_probability(previous, token):
        a = class_by_token[previous]
        b = class_by_token[token]
        transition_prob = (
            transitions[a, b] + 3 * class_counts[b] / class_counts.total()
        ) / (sum(transitions[a, c] for c in range(6)) + 3)
        return transition_prob * (counts[token] + 0.5) / class_counts[b]

    assert sum(
        bigram_probability(words[0], token) for token in [*counts, *oov_classes]
    ) == pytest.approx(1)
    eval_texts = {1: texts[1], None: texts[2] + " unseen", 3: None}
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*eval_texts.items(), (1, texts[1])])
    )
    rows = model.score(docs_df).collect()
    assert Counter(row.doc_id for row in rows) == {1: 2, None: 1, 3: 1}
    for row in rows:
        bigrams = pairwise([END, *split_lowercase_words(eval_texts[row.doc_id]), END])
        assert row.score == pytest.approx(
            sum(math.log10(bigram_probability(*bigram)) for bigram in bigrams)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_exchange_clustering_recovers_parts_of_speech_in_toy_grammar(spark):
    rng = random.Random(0)
    pos_groups = [
        [f"{pos}{n}" for n in range(6)] for pos in ("article", "noun", "verb")
    ]
    texts = [
        " ".join(rng.choice(group) for group in pos_groups * 3) for _ in range(200)
    ]
    model = fit_class_model(
        make_documents_df(spark, enumerate(texts)), n_classes=4, sweeps=3, n_endings=1
    )
    assigned_classes = [
        set(model.classes[model.lexicon.value.look_up(pa.array(group))[0]])
        for group in pos_groups
    ]
    assert sorted(map(sorted, assigned_classes)) == [[1], [2], [3]]


@pytest.mark.parametrize("seed", range(10))
def test_reassign_symbol_selects_maximum_likelihood_class(seed):
    rng = np.random.default_rng(seed)
    sequence = np.r_[0, rng.integers(0, 9, 200), 0]
    classes = np.r_[0, rng.integers(1, 4, 8)]

    def count_bigrams(labels, size):
        return np.bincount(
            labels[:-1] * size + labels[1:], minlength=size**2
        ).reshape(size, size)

    def count_transitions_after_move(target_class):
        return count_bigrams(
            np.where(sequence == 5, target_class, classes[sequence]), 4
        ).astype(float)

    best_class = max(
        range(1, 4),
        key=lambda target: exchange.log_likelihood(
            count_transitions_after_move(target)
        ),
    )
    bigrams = count_bigrams(sequence, 9)
    transitions = count_transitions_after_move(classes[5])
    contexts = exchange._SymbolContexts(5, np.arange(9), bigrams[5], bigrams[:, 5])
    exchange._reassign_symbol(contexts, classes, transitions)
    assert classes[5] == best_class
    assert (transitions == count_transitions_after_move(best_class)).all()


@pytest.mark.parametrize(("training", "n_known"), [([], 0), ([(1, None), (2, "")], 1)])
def test_model_with_empty_vocabulary_returns_finite_scores(spark, training, n_known):
    model = fit_class_model(make_documents_df(spark, training), sweeps=1)
    (row,) = model.score(make_documents_df(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, n_known, len(training))
    assert -math.inf < row.score < 0
    assert model.score(make_documents_df(spark, [])).isEmpty()
