"""Test batch and streaming pattern matching against a Python reference implementation, using synthetic events."""

import random
from collections import defaultdict

import pytest

from shoplens.cli import build_parser
from shoplens.jobs.patterns import event_pattern_matches
from shoplens.operators.patterns import Pattern, Step, find_pattern_matches
from shoplens.sources.feeds import BEHAVIOR
from shoplens.sources.streams import Source
from tests.support import FeedDirectory, events, add_sequence_numbers, values

MAX_DELAY_SECONDS = 3

# Each value is (time limit, step specs). A step spec is (accepted behaviors, requires strict contiguity).
PATTERNS = {
    "one step": (1, [({"buy"}, False)]),
    "mixed": (9, [({"pv"}, False), ({"cart", "fav"}, True), ({"buy"}, False)]),
    "direct after eventual": (
        14,
        [({"cart"}, False), ({"buy"}, False), ({"pv", "buy"}, True), ({"pv"}, False)],
    ),
    "repeating": (4, [({"pv"}, False)] * 3),
}


def build_steps(step_specs):
    conditions = (
        f"behavior IN ({', '.join(map(repr, sorted(accepted)))})"
        for accepted, _ in step_specs
    )
    return [
        Step(f"step{i}", condition, step_specs[i][1])
        for i, condition in enumerate(conditions)
    ]


def generate_events():
    rng = random.Random(5)
    behaviors = ["pv", "pv", "pv", "cart", "fav", "buy", "buy", None]
    times = (
        tick - rng.randint(0, MAX_DELAY_SECONDS)
        for tick in sorted(rng.choices(range(-60, 60), k=900))
    )
    return [
        (
            rng.choice([1, 1, 2**62 + 1, 2**62, None]),
            rng.randint(1, 2),
            1,
            rng.choice(behaviors),
            t,
        )
        for t in times
    ]


def reference_pattern_matches(rows, within, step_specs):
    """Return the expected matches and the sequence numbers of start events whose match never completes."""
    events_by_key = defaultdict(list)
    matches = []
    unmatched_seqs = []
    for seq, user, item, _, behavior, time in add_sequence_numbers(rows):
        if user is not None:
            events_by_key[user, item].append((time, seq, behavior))
    for key, key_events in events_by_key.items():
        key_events.sort()
        for start in (
            i for i, event in enumerate(key_events) if event[2] in step_specs[0][0]
        ):
            matched = [key_events[start]]
            for event in key_events[start + 1 :]:
                if (
                    len(matched) == len(step_specs)
                    or event[0] - matched[0][0] >= within
                ):
                    break
                accepted, is_strict = step_specs[len(matched)]
                if event[2] in accepted:
                    matched.append(event)
                elif is_strict:
                    break
            if len(matched) == len(step_specs):
                matches.append(
                    (
                        *key,
                        *(event[1] for event in matched),
                        *(event[0] for event in matched),
                    )
                )
            else:
                unmatched_seqs.append(key_events[start][1])
    return sorted(matches), sorted(unmatched_seqs)


@pytest.mark.parametrize("name", PATTERNS)
def test_batch_matches_reference(spark, either_path, name):
    within, step_specs = PATTERNS[name]
    pattern = Pattern(build_steps(step_specs), within)
    matches_df = find_pattern_matches(
        events(spark, BEHAVIOR, generate_events()), ["user_id", "item_id"], pattern
    )
    assert (
        values(matches_df)
        == reference_pattern_matches(generate_events(), within, step_specs)[0]
        != []
    )


@pytest.mark.parametrize("name", PATTERNS)
def test_stream_matches_reference_across_micro_batches_and_time_slices(
    side_by_side, tmp_path, name
):
    def run_pattern_job(spark, name):
        (within, specs), feed_dir, rows = (
            PATTERNS[name],
            FeedDirectory(tmp_path / name, BEHAVIOR),
            generate_events(),
        )
        for start in range(0, len(rows), 180):
            feed_dir.send(*rows[start : start + 180])
        source = Source(feed_dir.source.path, options={"maxFilesPerTrigger": "1"})
        settings = dict(
            within=within, slice_seconds=20, timeouts=True, delay=MAX_DELAY_SECONDS
        )
        job = event_pattern_matches(
            spark, source, str(tmp_path / name / "out"), build_steps(specs), **settings
        )
        return values(job.table("matches")), values(job.table("timeouts"), "seq")

    assert side_by_side(run_pattern_job) == reference_pattern_matches(
        generate_events(), *PATTERNS[name]
    )


def test_cli_parses_steps():
    steps = ["view: behavior = 'a:b'", "directly save: item_id > 1"]
    arguments = build_parser().parse_args(
        ["event-pattern-matches", "/in", "/out", *steps, "--keys", "user_id"]
    )
    assert arguments.steps == [
        Step("view", "behavior = 'a:b'"),
        Step("save", "item_id > 1", directly=True),
    ]
    assert arguments.keys == ["user_id"]


@pytest.mark.parametrize("names", [[], ["a", "A"], ["two words"], ["epoch"]])
def test_pattern_requires_unique_valid_step_names(names):
    with pytest.raises(ValueError, match="different names"):
        Pattern([Step(name, "true") for name in names], 5)
