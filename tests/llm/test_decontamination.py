import random
import re
from collections import defaultdict

import pytest

from shoplens.llm import decontamination
from shoplens.llm.decontamination import (
    ContaminationRule,
    find_benchmark_leaks,
    drop_contaminated,
)
from shoplens.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

# Synthetic question written for these tests.
QUESTION_TEMPLATE = (
    "{} walks {} {} along the river every morning while {} rides a bicycle around the lake. Later {} tells {} about "
    "the long walk, and then {} asks how far {} still has to go before sunset."
)
ORIGINAL = QUESTION_TEMPLATE.format(
    "Tom", "3", "miles", "Sara", "Tom", "Sara", "Sara", "Tom"
)
VARIANT = QUESTION_TEMPLATE.format(
    "Amélie", "1,250.5", "km", "Ravi", "Amélie", "Ravi", "Ravi", "Amélie"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Ann", "7", "meters", "Bob", "Cleo", "Dev", "Eli", "Fay"
)
SINGLE_NAME_VARIANT = QUESTION_TEMPLATE.format("Ann", "seven", "meters", *["Ann"] * 5)


def make_benchmark_df(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_flags_exactly_the_documents_quoting_a_benchmark_question(spark, small_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_stored_rows(small_dir, "benchmark", ["text"])
        )
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in read_stored_rows(small_dir)
    ]
    assert sum(is_leak for _, is_leak in expected) > 10
    assert_rows(
        benchmark_contamination(spark, small_dir), "doc_id contaminated", expected
    )


def test_substituted_values_match_only_if_consistent(spark, either_path):
    texts = [
        ORIGINAL,
        ORIGINAL.upper().replace(" ", " | "),
        ORIGINAL.lower(),
        VARIANT,
        INCONSISTENT_VARIANT,
        SINGLE_NAME_VARIANT,
    ]
    docs_df = make_documents_df(
        spark,
        [
            (i, f"{generate_text(i, 20)} {text} {generate_text(-i, 20)}")
            for i, text in enumerate(texts)
        ],
    )
    benchmark_df = make_benchmark_df(spark, (5, ORIGINAL))
    expected = [(0, 5, 1.0, 0), (1, 5, 1.0, 0), (2, 5, 1.0, 0), (3, 5, 1.0, 4)]
    assert_rows(
        find_benchmark_leaks(docs_df, benchmark_df),
        "doc_id item_id coverage changed_slots",
        expected,
    )


def test_inconsistent_values_match_when_consistency_check_is_disabled(spark):
    docs_df = make_documents_df(
        spark, [(1, INCONSISTENT_VARIANT), (2, SINGLE_NAME_VARIANT)]
    )
    lenient_rule = ContaminationRule(min_consistency=-1)
    assert_rows(
        find_benchmark_leaks(
            docs_df, make_benchmark_df(spark, (5, ORIGINAL)), lenient_rule
        ),
        "doc_id",
        [(1,), (2,)],
    )


def test_detects_number_heavy_question_with_substituted_values(spark):
    # The question and documents are synthetic.
    template = (
        "{} ran {} miles in {} minutes and {} ran {} miles in {} minutes. Who won?"
    )
    rows = [
        (1, template.format("Tom", 6, 45, "Sara", 9, 80)),
        (
            2,
            f"{generate_text(2, 20)} {template.format('Ravi', 3, 21, 'Ann', 4, 33)} {generate_text(-2, 20)}",
        ),
        (3, template.format("Ann", 3, 21, "Ann", 4, 33).replace("miles", "km", 1)),
        (4, "Oslo 3 km 9 min and Bergen 4 km 12 min"),
    ]
    items = [
        (1, template.format("Tom", 5, 40, "Sara", 8, 70)),
        (2, "Tom 5 miles 40 minutes and Sara 8 miles 70 minutes"),
    ]
    leaks_df = find_benchmark_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, *items)
    )
    assert_rows(
        leaks_df,
        "doc_id item_id matched_tokens changed_slots",
        [(1, 1, 17, 4), (2, 1, 17, 6)],
    )


def test_value_list_matches_only_next_to_question_text(spark, either_path):
    def format_values(start):
        return ", ".join(map(str, range(start, start + 30)))

    # Synthetic questions. The prefix shared by nine of them is boilerplate.
    items = [
        *((i, f"Find the mean of {format_values(i)}") for i in range(9)),
        (9, f"{format_values(0)} has which median?"),
    ]
    rows = [
        (1, f"Find the mean of {format_values(100)}"),
        (None, f"{format_values(200)} has which median?"),
        (3, format_values(300)),
    ]
    leaks_df = find_benchmark_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, *items)
    )
    assert_rows(
        leaks_df,
        "doc_id item_id coverage",
        [*((1, i, 1.0) for i in range(9)), (None, 9, 1.0)],
    )


def test_detects_copied_text_despite_value_list_conflicts(spark):
    docs_df = make_documents_df(
        spark, [(1, f"{VARIANT} {' '.join(map(str, range(10, 26)))}")]
    )
    leaks_df = find_benchmark_leaks(
        docs_df, make_benchmark_df(spark, (5, f"{ORIGINAL} {'4 5 6 7 ' * 4}"))
    )
    assert_rows(leaks_df, "doc_id item_id", [(1, 5)])


def test_handles_partial_matches_and_short_or_edge_case_items(spark):
    long_words = generate_text("question", 40).split()
    short_question = generate_text("short", 6)
    items = [
        (1, " ".join(long_words)),
        (1, " ".join(long_words)),
        (None, short_question),
        (2, None),
        (3, ""),
        (4, "Who wrote Hamlet?"),
    ]
    items.append((5, " ".join(map(str, range(20)))))
    contaminated_rows = [
        (1, " ".join(long_words[5:18])),
        (2, " ".join([*long_words[:9], "inserted", *long_words[9:18]])),
        (None, f"so {short_question}!"),
        (7, "Quiz: who wrote HAMLET"),
        *[(3, f"{generate_text(3, 30_000)} {' '.join(long_words)}")] * 2,
    ]
    clean_rows = [
        *make_edge_case_rows(),
        (3, "the same id with another text"),
        (4, " ".join(long_words[:12])),
        (8, "Who wrote Macbeth? Who wrote"),
        (5, " ".join(long_words[12:19])),
        (6, " ".join(map(str, range(50, 90)))),
    ]
    docs_df = make_documents_df(spark, contaminated_rows + clean_rows)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, *items))
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df, "doc_id text", clean_rows)


def test_common_phrase_is_counted_without_join_explosion(
    spark, either_path, monkeypatch
):
    def spy_matches(*args):
        matches_df = original_matches(*args)
        match_counts.append(matches_df.count())
        return matches_df

    original_matches = decontamination._matches
    match_counts = []
    monkeypatch.setattr(decontamination, "_matches", spy_matches)
    prefix = generate_text("opening", 10)
    preamble = generate_text("preamble", 13)
    items = [
        (i, f"{prefix if i < 200 else preamble} {generate_text(i, 30)}")
        for i in range(210)
    ]
    unique_phrase = " ".join(generate_text(7, 30).split()[10:18])
    rows = [
        (1, f"{prefix} between {unique_phrase}"),
        (2, unique_phrase),
        (3, preamble),
        (4, items[9][1]),
    ]
    rows += [(i, f"{prefix} {generate_text(1000 + i, 5)}") for i in range(10, 510)]
    expected = [(1, 7, 18), (4, 9, 40), *((3, i, 13) for i in range(200, 210))]
    leaks_df = find_benchmark_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, *items)
    )
    assert_rows(leaks_df, "doc_id item_id matched_tokens", expected)
    assert match_counts[0] < len(rows)


def test_empty_benchmark_keeps_all_documents(spark):
    assert_rows(
        drop_contaminated(
            make_documents_df(spark, make_edge_case_rows()), make_benchmark_df(spark)
        ),
        "doc_id text",
        make_edge_case_rows(),
    )


@pytest.mark.parametrize("lowered", ["nothing", "names", "everything"])
def test_detects_generated_variants_and_ignores_unrelated_questions(spark, lowered):
    # Synthetic questions whose originals coincidentally repeat a number and use the labels A and B.
    templates = [
        "{p} has {m} apples and buys {n} more from {q} at the market. How many apples does {p} have now?",
        "Train {a} leaves {p} at {m} mph and train {b} leaves {q} at {n} mph. When does {a} meet {b}?",
        "A tank {a} holds {m} {u} of water and a second tank {b} holds {n} {u}. How much more does {a} hold?",
        "{p} is {m} years older than {q}. In {n} years {p} will be twice as old. How old is {q} today?",
    ]
    rng = random.Random(3)
    names = ["Ann", "Bob", "Ravi", "Amélie", "Chen", "Oslo"]

    def make_variant(template):
        (p, q), (a, b), (m, n) = (
            rng.sample(names, 2),
            rng.sample("ACGLMXYZ", 2),
            rng.choices(range(9), k=2),
        )
        if lowered == "names":
            p, q = p.lower(), q.lower()
        text = template.format(p=p, q=q, a=a, b=b, m=m, n=n, u=rng.choice(["ml", "kg"]))
        return text.lower() if lowered == "everything" else text

    originals = [
        template.format(p="Tom", q="Sara", a="A", b="B", m=5, n=5, u="liters")
        for template in templates
    ]
    rows = [
        (
            i,
            f"{generate_text(i, 10)}. {make_variant(templates[i % 4])} {generate_text(-i, 10)}",
        )
        for i in range(800)
    ]
    leaks_df = find_benchmark_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, *enumerate(originals[:3])),
    )
    assert_rows(
        leaks_df,
        "doc_id item_id coverage",
        [(i, i % 4, 1.0) for i in range(800) if i % 4 < 3],
    )


def test_does_not_infer_names_from_a_few_common_words(spark):
    # The question and documents are synthetic.
    benchmark_df = make_benchmark_df(
        spark, (1, "Who was the first Mayor of the Green Valley?")
    )
    rows = [
        (1, "It was the first time of the year that it rained."),
        (2, "Who was the first King of the Blue Hills?"),
    ]
    assert_rows(
        find_benchmark_leaks(make_documents_df(spark, rows), benchmark_df),
        "doc_id",
        [(2,)],
    )


def classify_token(word):
    return (
        "number"
        if word.isdigit()
        else "unit" if word in ("km", "kg") else "name" if word.istitle() else "plain"
    )


def get_candidate_matches(pairs, n_tokens, rule):
    """Yield the match types that apply to a window of ``(question word, document word)`` pairs."""
    if all(item_word.lower() == doc_word.lower() for item_word, doc_word in pairs):
        yield "literal"
    slots = [
        (classify_token(item_word), classify_token(doc_word))
        for item_word, doc_word in pairs
        if classify_token(item_word) != "plain"
    ]
    if (
        slots
        and n_tokens >= rule.shortest_template
        and all(a == b for a, b in pairs if classify_token(a) == "plain")
    ):
        mismatches = [
            (item_type, doc_type)
            for item_type, doc_type in slots
            if item_type != doc_type
        ]
        if not mismatches:
            yield from (
                ["template", "guess", "wording"]
                if 2 * len(slots) <= len(pairs)
                else ["template", "guess"]
            )
        elif set(mismatches) <= {("name", "plain"), ("name", "unit")}:
            if (
                len(slots) < len(pairs) == rule.window
                and 2 * len(mismatches) <= rule.window
            ):
                yield "guess"


def meets_match_thresholds(match_type, pairs, rule):
    bindings = {
        (item_word, doc_word.lower())
        for item_word, doc_word in pairs
        if classify_token(item_word) in ("name", "unit")
    }
    names = [
        doc_word
        for item_word, doc_word in bindings
        if classify_token(item_word) == "name"
    ]
    conflicts = len(bindings) - len(dict(bindings)) + len(names) - len(set(names))
    n_plain = sum(classify_token(item_word) == "plain" for item_word, _ in pairs)
    min_plain = (
        rule.min_plain_to_guess if match_type == "guess" else rule.min_plain_tokens
    )
    return (
        n_plain >= min_plain
        and 1 - 2 * conflicts / max(len(bindings), 1) >= rule.min_consistency
    )


def find_matched_positions(question, doc_words, rule):
    """Return the question positions that a document matches, trying every alignment offset."""
    window_size = min(len(question), rule.window)
    covered = set()
    for offset in range(-len(question), len(doc_words)):
        alignments = defaultdict(dict)
        for start in range(
            max(0, -offset),
            min(len(question), len(doc_words) - offset) - window_size + 1,
        ):
            window = {
                i: (question[i], doc_words[i + offset])
                for i in range(start, start + window_size)
            }
            for match_type in get_candidate_matches(
                window.values(), len(question), rule
            ):
                alignments[match_type] |= window
        for match_type, pairs in alignments.items():
            if match_type == "literal" or meets_match_thresholds(
                match_type, pairs.values(), rule
            ):
                covered.update(pairs)
    return covered


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(window=4, min_tokens=9, min_plain_to_guess=5),
    ],
)
def test_leaks_match_brute_force_reference(spark, rule):
    rng = random.Random(rule.window)
    vocab_by_type = {
        "plain": "red blue sells buys more than near old".split(),
        "name": ["Ann", "Bob", "Cleo", "Dev"],
        "number": ["3", "14", "150"],
        "unit": ["km", "kg"],
    }

    def sample_words(count, weights=(6, 2, 2, 1)):
        return [
            rng.choice(vocab)
            for vocab in rng.choices(list(vocab_by_type.values()), weights, k=count)
        ]

    def perturb(question):
        substitutions = {
            old: new
            for vocab in vocab_by_type.values()
            for old, new in zip(vocab, rng.sample(vocab, len(vocab)))
        }
        lowercase_rate = rng.choice([0, 0.5, 1])
        noise_rate = rng.choice([0, 0.05, 0.2])
        for word in question[rng.choice([0, 0, 5]) :]:
            if classify_token(word) != "plain":
                word = (
                    rng.choice(vocab_by_type[classify_token(word)])
                    if rng.random() < noise_rate
                    else substitutions[word]
                )
            word = word.lower() if rng.random() < lowercase_rate else word
            yield from (
                sample_words(rng.randrange(3))
                if rng.random() < noise_rate / 2
                else [word]
            )

    prefix = sample_words(9)
    questions = [sample_words(count) for count in (3, 4, 5, 7, 8, 12, 16, 20, 30, 40)]
    questions += [prefix + sample_words(20) for _ in range(8)] + [
        sample_words(8) + sample_words(12, (0, 1, 3, 1)) for _ in range(2)
    ]
    texts = [
        [*sample_words(6), *perturb(rng.choice(questions)), *sample_words(6)]
        for _ in range(80)
    ]
    expected = [
        (doc_id, item_id, n_matched)
        for doc_id, text in enumerate(texts)
        for item_id, question in enumerate(questions)
        if (n_matched := len(find_matched_positions(question, text, rule)))
        >= min(rule.min_tokens, rule.min_share * len(question))
    ]
    assert 20 < len({doc_id for doc_id, _, _ in expected}) < len(texts)
    docs_df = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    leaks_df = find_benchmark_leaks(
        docs_df, make_benchmark_df(spark, *enumerate(map(" ".join, questions))), rule
    )
    assert_rows(leaks_df, "doc_id item_id matched_tokens", expected)
