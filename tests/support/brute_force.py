"""Brute-force Python reference implementations and edge-case test inputs."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise


def split_lines(texts):
    """Split the texts into lines and return a list of tokens for each line."""
    lines = (line for text in texts if text for line in re.split("\r\n|\r|\n", text))
    return [
        re.findall("[^ \t-\r]+", re.sub("[,.?!;]", "", line).lower()) for line in lines
    ]


def bigram_counts(texts):
    return Counter(pair for words in split_lines(texts) for pair in pairwise(words))


def word_counts(texts):
    return Counter(word for words in split_lines(texts) for word in words)


def maximal_phrases(texts, more_than=10):
    lines, frequent, length = split_lines(texts), {}, 2
    while True:
        counts = Counter(
            tuple(words[i : i + length])
            for words in lines
            for i in range(len(words) - length + 1)
        )
        new_phrases = {phrase: n for phrase, n in counts.items() if n > more_than}
        if not new_phrases:
            break
        frequent |= new_phrases
        length += 1
    subphrases = {part for phrase in frequent for part in (phrase[1:], phrase[:-1])}
    return [
        (" ".join(p), len(p), n) for p, n in frequent.items() if p not in subphrases
    ]


def pagerank(texts, iterations=20):
    edges = bigram_counts(texts)
    out_weights = Counter()
    for (word, _), n in edges.items():
        out_weights[word] += n
    words = list(word_counts(texts))
    scores = dict.fromkeys(words, 1 / len(words))
    for _ in range(iterations):
        dangling_mass = sum(
            score for word, score in scores.items() if not out_weights[word]
        )
        contribs = dict.fromkeys(words, dangling_mass / len(words))
        for (word, target), n in edges.items():
            contribs[target] += scores[word] * n / out_weights[word]
        scores = {
            word: 0.15 / len(words) + 0.85 * contrib
            for word, contrib in contribs.items()
        }
    return list(scores.items())


def haversine_distance(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    cos_product = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2
    h = min(
        1.0, max(0.0, h + cos_product * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    )
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def site_pairs(sites):
    """Return all site pairs as (lat1, lon1, lat2, lon2, distance), closest first."""
    pairs = (
        (*a, *b, haversine_distance(a, b)) for a, b in combinations(sorted(sites), 2)
    )
    return sorted(pairs, key=lambda pair: (round(pair[4], 9), pair))


def point_pairs(points):
    """Return all pairs with id1 < id2 as (id1, name1, id2, name2, distance), closest first."""
    with_id = [point for point in points if point[0] is not None]
    pairs = (
        (*a[:2], *b[:2], haversine_distance(a[2:], b[2:]))
        for a in with_id
        for b in with_id
        if a[0] < b[0]
    )
    return sorted(
        pairs, key=lambda p: (p[4], p[0], p[2], *map(_nulls_first_key, (p[1], p[3])))
    )


def nearest(position, sites, k):
    """Return the k sites nearest to `position` as (lat, lon, distance)."""
    candidates = ((*site, haversine_distance(position, site)) for site in sites)
    return sorted(
        candidates, key=lambda candidate: (round(candidate[2], 9), candidate)
    )[:k]


def find_neighbours(sites, radius_km):
    """Map each site to the set of sites within `radius_km`, including itself."""
    adjacency = {site: {site} for site in sites}
    for a, b in combinations(sites, 2):
        if (
            abs(a[0] - b[0]) * 111 <= radius_km
            and haversine_distance(a, b) <= radius_km
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def find_connected_components(adjacency):
    """Map each node to the smallest node in its connected component, given adjacency sets."""
    labels = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack.extend(adjacency[node] & adjacency.keys())
    return labels


def strewn_fields(record_counts, radius_km=1.0):
    labels = find_connected_components(find_neighbours(list(record_counts), radius_km))
    n_sites = Counter(labels.values())
    n_records = Counter()
    for site, n in record_counts.items():
        n_records[labels[site]] += n
    return [
        (*site, *label, n_sites[label], n_records[label])
        for site, label in labels.items()
    ]


def density_clusters(sites, radius_km=1.0):
    adjacency = find_neighbours(sites, radius_km)
    core_labels = find_connected_components(
        {
            site: neighbours
            for site, neighbours in adjacency.items()
            if len(neighbours) >= 5
        }
    )
    rows = []
    for site, neighbours in adjacency.items():
        label = min(
            (core_labels[other] for other in neighbours if other in core_labels),
            default=None,
        )
        kind = "core" if site in core_labels else "border" if label else "noise"
        rows.append((*site, len(neighbours), kind, *(label or (None, None))))
    return rows


def group_by_label(labels):
    """Group (member, label) pairs by label and return the member sets."""
    groups = defaultdict(set)
    for member, label in labels:
        groups[label].add(member)
    return {frozenset(group) for group in groups.values()}


def generate_edge_case_sites(seed, scattered=60):
    """Generate polar and antimeridian sites, dense clusters, a chain, a grid and isolated sites."""
    rng = random.Random(seed)

    def sample_cluster(lat, lon, stddev, n):
        return [
            (lat + rng.gauss(0, stddev), lon + rng.gauss(0, stddev)) for _ in range(n)
        ]

    sites = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(scattered)]
    sites += [(90 - rng.uniform(0, 0.02), rng.uniform(-180, 180)) for _ in range(15)]
    sites += [(-90.0, float(lon)) for lon in range(-180, 181, 90)]
    sites += [
        (lat, (lon + 180) % 360 - 180)
        for lat, lon in sample_cluster(-20, 180, 0.01, 30)
    ]
    sites += sample_cluster(45, 45, 0.0001, 90) + sample_cluster(45.02, 45, 0.008, 30)
    sites += [(10.0, 20 + 0.0089 * i) for i in range(60)]
    sites += [(-5 + i / 128, 60 + j / 128) for i in range(5) for j in range(5)]
    return sorted({(round(lat, 7), round(lon, 7)) for lat, lon in sites})


def _nulls_first_key(value):
    return (value is not None, value or "")
