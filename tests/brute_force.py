"""Pure-Python reference implementations of the distributed operators."""

from collections import Counter, defaultdict


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assign_session_starts(times, length):
    session_start = None
    for time in sorted(times):
        if session_start is None or time >= session_start + length:
            session_start = time
        yield time, session_start


def components(edges):
    """Yield each connected component of ``edges`` as a set of nodes."""
    neighbours = group_by_key([*edges, *((target, source) for source, target in edges)])
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        yield component


def find_bipartite_core(edges, min_left_degree, min_right_degree):
    while True:
        left_degrees, right_degrees = Counter(edge[0] for edge in edges), Counter(
            edge[1] for edge in edges
        )
        remaining_edges = [
            edge
            for edge in edges
            if left_degrees[edge[0]] >= min_left_degree
            and right_degrees[edge[1]] >= min_right_degree
        ]
        if remaining_edges == edges:
            return remaining_edges
        edges = remaining_edges


def page_rank(edges, iterations, damping):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    dangling_nodes = nodes - {source for source, _, _ in edges}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in dangling_nodes) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def area_under_curve(labelled_scores):
    scores = group_by_key(labelled_scores)
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in scores[True] for neg in scores[False]
    )
    return u_statistic / (len(scores[True]) * len(scores[False]))


def match_one_to_one(events, before, after):
    """Yield ``(pay seq, receipt seq)`` for one transaction's ``(time, seq, is_receipt)``; an unmatched side is None."""

    def to_seq_pair(*pair_events):
        seqs = {is_receipt: seq for _, seq, is_receipt in pair_events}
        return seqs.get(False), seqs.get(True)

    pending = None
    for event in sorted(events):
        if (
            pending
            and pending[2] != event[2]
            and event[0] - pending[0] <= (before if pending[2] else after)
        ):
            yield to_seq_pair(pending, event)
            pending = None
        else:
            yield from [to_seq_pair(pending)] if pending else []
            pending = event
    yield from [to_seq_pair(pending)] if pending else []


def find_failure_bursts(logins, span):
    """Yield each burst of failures in one user's ``(time, seq, failed)`` that no successful login interrupts."""
    burst = []
    for time, seq, failed in sorted(logins):
        if burst and time > burst[0][0] + span:
            yield burst
            burst = []
        burst = [*burst, (time, seq)] if failed else []
    yield from [burst] if burst else []
