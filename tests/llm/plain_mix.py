"""The mix's targets and flow in plain Python, as the tests compare them."""

from __future__ import annotations


def plain_targets(sizes: dict[str, int], weights: dict[str, float], share: float, most_passes: int) -> dict[str, float]:
    """Fill one source after the other, the one that reaches its limit first in front."""
    left, targets = share * sum(sizes.values()), {}
    for source in sorted(sizes, key=lambda s: sizes[s] / weights[s]):
        open_weight = sum(weights[s] for s in sizes if s not in targets)
        targets[source] = min(left * weights[source] / open_weight, most_passes * sizes[source])
        left -= targets[source]
    return targets


def plain_flow(groups: list[tuple[tuple[str, ...], int]], demand: dict[str, int], most_passes: int) -> tuple[int, int]:
    """Words and cost of the cheapest largest flow, moved word by word along Bellman-Ford paths."""
    edges = []  # from, to, room, cost; each is followed by its reverse

    def edge(a, b, room, cost):
        edges.extend([[a, b, room, cost], [b, a, 0, -cost]])

    for source, words in demand.items():
        edge("start", source, words, 0)
    for g, (sources, size) in enumerate(groups):
        for source in sources:
            edge(source, g, 10**6, 0)
        for number in range(1, most_passes + 1):
            edge(g, "end", size, number)
    words = cost = 0
    while True:
        reached, changed = {"start": (0, None)}, True
        while changed:
            changed = False
            for i, (a, b, room, price) in enumerate(edges):
                if room and a in reached and (b not in reached or reached[a][0] + price < reached[b][0]):
                    reached[b], changed = (reached[a][0] + price, i), True
        if "end" not in reached:
            return words, cost
        words, cost, node = words + 1, cost + reached["end"][0], "end"
        while node != "start":
            i = reached[node][1]
            edges[i][2] -= 1
            edges[i ^ 1][2] += 1
            node = edges[i][0]
