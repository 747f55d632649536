"""Pure-Python reference implementations of the reporting jobs, using dicts and loops, not SQL.

Each public method is named after a job and yields that job's expected rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from statistics import correlation

BETA, TAX, STEPS = 0.85, 1 - 0.85, 25
TRIM_CHARS = "".join(map(chr, range(0x21)))


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def round_to_nine_digits(value):
    return float(f"{value:.8e}")


def top_k_entries(values, k=None):
    """Return (position, key, value) for the top ``k`` entries of a dictionary by value."""
    sorted_keys = sorted(
        values, key=lambda key: (-round_to_nine_digits(values[key]), key)
    )
    return [
        (position, key, values[key])
        for position, key in enumerate(sorted_keys[:k], start=1)
    ]


def totals(pairs):
    sums = defaultdict(float)
    for key, value in pairs:
        sums[key] += value
    return dict(sums)


def group_by_key(pairs):
    grouped = defaultdict(list)
    for key, value in pairs:
        grouped[key].append(value)
    return grouped


def weighted_shares(links):
    """Normalize (source, target, weight) links per source into (source, target, share)."""
    total_weights = totals((src, weight) for src, _, weight in links)
    return [(src, dst, weight / total_weights[src]) for src, dst, weight in links]


def uniform_shares(links):
    return weighted_shares([(src, dst, 1) for src, dst in links])


def sum_incoming_rank(shares, ranks):
    return totals(
        (dst, ranks[src] * share) for src, dst, share in shares if src in ranks
    )


def history(shares, initial_ranks, beta=1.0, teleport=0.0):
    states = [initial_ranks]
    for _ in range(STEPS):
        states.append(
            {
                p: beta * r + teleport
                for p, r in sum_incoming_rank(shares, states[-1]).items()
            }
        )
    return states


def taxed_history(shares, pages):
    return history(shares, dict.fromkeys(pages, 1 / len(pages)), BETA, TAX / len(pages))


def parse_link_line(text):
    """Parse a line into (source, targets), or return an error code if it is malformed."""
    parts = [re.findall(f"[^{TRIM_CHARS}]+", part) for part in text.split(":")]
    is_numeric = [
        all(re.fullmatch("[0-9]{1,18}", token) for token in part) for part in parts
    ]
    if len(parts) == 1:
        return "no_colon" if parts[0] else "blank"
    if len(parts[0]) != 1 or not is_numeric[0]:
        return "bad_source"
    return (int(parts[0][0]), [*map(int, parts[1])]) if is_numeric[1] else "bad_target"


class ReferenceDumpJobs:
    def __init__(self, link_lines, title_lines, **_):
        self.parsed = [
            (position, text, parse_link_line(text))
            for position, text in sorted(link_lines)
        ]
        self.lines = [line for *_, line in self.parsed if isinstance(line, tuple)]
        self.titles = {
            page: row[1] for page, row in enumerate(sorted(title_lines), start=1)
        }
        self.shares = [
            (src, dst, 1 / len(targets))
            for src, targets in self.lines
            for dst in targets
        ]
        self.links = [link[:2] for link in self.shares]
        self.outgoing, self.incoming = map(Counter, zip(*self.links))
        self.pages = {*self.titles, *self.incoming, *[src for src, _ in self.lines]}
        self.taxed = taxed_history(self.shares, self.titles)
        initial_ranks = totals((src, 1 / len(self.lines)) for src, _ in self.lines)
        self.ideal = history(self.shares, initial_ranks)

    def compare_variants(self):
        ranks = self.ideal[-1], self.taxed[-1]
        positions = [
            {page: position for position, page, _ in top_k_entries(variant)}
            for variant in ranks
        ]
        for page in ranks[0].keys() | ranks[1].keys():
            ideal_pos, taxed_pos = (variant.get(page) for variant in positions)
            position_gain = ideal_pos and taxed_pos and ideal_pos - taxed_pos
            yield page, ranks[0].get(page), ranks[1].get(
                page
            ), ideal_pos, taxed_pos, position_gain

    def keyword_subgraph_ranks(self):
        matched = {
            page for page, title in self.titles.items() if "harbor" in lower(title)
        }
        lines = [
            (src, [d for d in targets if d in matched])
            for src, targets in self.lines
            if src in matched
        ]
        shares = [
            (src, dst, 1 / len(targets)) for src, targets in lines for dst in targets
        ]
        for position, page, rank in top_k_entries(taxed_history(shares, matched)[-1]):
            yield position, page, self.titles[page], rank

    def audit_link_lines(self):
        seen_sources = set()
        for position, text, line in self.parsed:
            if isinstance(line, str):
                yield position, line
                continue
            src, targets = line
            findings = {
                "extra_colon": text.count(":") > 1,
                "no_targets": not targets,
                "repeated_source": src in seen_sources,
                "repeated_target": len(set(targets)) < len(targets),
                "self_link": src in targets,
                "untitled_source": src not in self.titles,
                "untitled_target": set(targets) - self.titles.keys(),
            }
            yield from (
                (position, name) for name, applies in findings.items() if applies
            )
            seen_sources.add(src)

    def dump_summary(self):
        dead_ends, orphans = (
            self.titles.keys() - degrees for degrees in (self.outgoing, self.incoming)
        )
        lines = self.titles, self.parsed, self.lines, {src for src, _ in self.lines}
        links = (
            self.links,
            set(self.links),
            [src for src, dst in self.links if src == dst],
        )
        pages = self.pages - self.titles.keys(), dead_ends, orphans, dead_ends & orphans
        yield tuple(map(len, lines + links + pages))

    def degree_distribution(self):
        for direction, counts in ("in", self.incoming), ("out", self.outgoing):
            degrees = [counts[page] for page in self.pages]
            for degree, n_pages in Counter(degrees).items():
                yield direction, degree, n_pages, sum(
                    d >= degree for d in degrees
                ) / len(degrees)

    def rank_mass_balance(self):
        n_lines = Counter(src for src, targets in self.lines if targets)
        for step, (before, after) in enumerate(pairwise(self.taxed), start=1):
            total = sum(before.values())
            lost = sum(rank for page, rank in before.items() if not n_lines[page])
            gained = sum(
                rank * max(n_lines[page] - 1, 0) for page, rank in before.items()
            )
            tax = TAX * (total - lost + gained)
            teleport = TAX * len(after) / len(self.titles)
            yield step, total, lost, gained, tax, teleport, total - lost + gained - tax + teleport

    def rank_dropouts(self):
        for page in self.titles.keys() - self.taxed[-1].keys():
            step = [page in ranks for ranks in self.taxed].index(False)
            yield page, self.titles[page], step, self.taxed[step - 1][
                page
            ], self.incoming[page]

    def rank_convergence(self):
        for variant, states in ("ideal", self.ideal), ("taxation", self.taxed):
            for step, (before, after) in enumerate(pairwise(states), start=1):
                deltas = [
                    abs(before.get(page, 0) - after.get(page, 0)) for page in self.pages
                ]
                norms = [norm * (norm >= 1e-9) for norm in (sum(deltas), max(deltas))]
                yield variant, step, *norms, len(before.keys() - after.keys())

    def rank_contributors(self):
        ranks = self.taxed[-2]
        contribs_by_page = group_by_key(
            (d, (s, ranks[s] * share)) for s, d, share in self.shares if s in ranks
        )
        for page, contribs in contribs_by_page.items():
            for position, src, amount in top_k_entries(totals(contribs), 3):
                yield page, position, src, amount, amount / sum(
                    contrib for _, contrib in contribs
                )

    def rank_concentration(self):
        ranks = sorted(self.taxed[-1].values(), reverse=True)
        n, total = len(ranks), sum(ranks)
        top_shares = [
            sum(ranks[: math.ceil(n / divisor)]) / total for divisor in (100, 10)
        ]
        yield n, total, *top_shares, round(
            sum(a - b for a, b in combinations(ranks, 2)) / n / total, 9
        )

    def title_search_index(self):
        inverted_index = group_by_key(
            (word, (page, rank))
            for page, rank in self.taxed[-1].items()
            for word in re.findall(
                "[a-z0-9\x80-\U0010ffff]+", lower(self.titles.get(page, ""))
            )
        )
        for word, postings in inverted_index.items():
            yield from (
                (word, *entry, len(dict(postings)))
                for entry in top_k_entries(dict(postings), 5)
            )


class ReferenceStoreJobs:
    def __init__(
        self,
        page_catalog,
        page_links,
        topics,
        page_topics,
        page_reviews,
        **other_tables,
    ):
        self.catalog = {page: details for page, *details in page_catalog}
        self.rows = [row for row in page_links if None not in row[:2]]
        self.links = [row[:2] for row in self.rows]
        self.internal = [
            link for link in self.links if set(link) <= self.catalog.keys()
        ]
        self.topics = dict(topics)
        self.changes = other_tables["link_changes"]
        self.tags = {
            (p, t) for p, t in page_topics if p in self.catalog and t in self.topics
        }
        self.members = group_by_key((topic, page) for page, topic in self.tags)
        sorted_reviews = sorted(page_reviews, key=lambda review: (review[3], review[0]))
        self.verdicts = {
            page: label
            for _, page, label, _ in sorted_reviews
            if label in ("good", "spam")
        }
        self.ranks = self._ranks(uniform_shares(self.links))

    def _ranks(self, shares):
        return taxed_history(shares, self.catalog)[-1]

    def missing_pages(self):
        for page, rows in group_by_key((row[1], row) for row in self.rows).items():
            anchors = Counter(row[2] for row in rows if row[2])
            top_anchor = min(
                anchors, key=lambda anchor: (-anchors[anchor], anchor), default=None
            )
            if page not in self.catalog:
                yield page, len(rows), len({row[0] for row in rows}), top_anchor

    def page_degrees(self):
        roles = ["isolated", "orphan"], ["dead_end", "linked"]
        targets = group_by_key(self.links)
        sources = group_by_key(link[::-1] for link in self.links)
        for page in {*self.catalog, *targets, *sources}:
            incoming, outgoing = sources[page], targets[page]
            counts = (
                len(incoming),
                len(outgoing),
                len(set(incoming)),
                len(set(outgoing)),
            )
            yield page, page in self.catalog, *counts, roles[bool(incoming)][
                bool(outgoing)
            ]

    def rank_vs_popularity(self):
        views = {
            page: n
            for page, (*_, n) in self.catalog.items()
            if n is not None and n >= 0
        }
        for metric, counts in ("in_links", Counter(dst for _, dst in self.links)), (
            "views",
            views,
        ):
            pages = counts.keys() & self.ranks.keys() & self.catalog.keys()
            series = zip(
                *[
                    (round_to_nine_digits(self.ranks[page]), counts[page])
                    for page in pages
                ]
            )
            yield metric, len(pages), round(correlation(*series, method="ranked"), 9)

    def ranks_after_cleanup(self):
        redirects = {
            page: target
            for page, (_, target, _) in self.catalog.items()
            if target is not None
        }
        articles, pairs = self.catalog.keys() - redirects.keys(), set(self.links)
        for _ in redirects:
            pairs = {(src, redirects.get(dst, dst)) for src, dst in pairs}
        pairs = [
            (src, dst) for src, dst in pairs if src != dst and {src, dst} <= articles
        ]
        ranks, (out_deg, in_deg) = taxed_history(uniform_shares(pairs), articles)[
            -1
        ], map(Counter, zip(*pairs))
        return (
            (page, in_deg[page], out_deg[page], ranks.get(page)) for page in articles
        )

    def ranks_traffic_weighted(self):
        weighted_links = [
            (src, dst, max(clicks or 0, 0) + 1) for src, dst, _, clicks in self.rows
        ]
        return self._ranks(weighted_shares(weighted_links)).items()

    def topic_biased_ranks(self):
        shares = uniform_shares(self.internal)
        for topic, members in self.members.items():
            ranks = {}
            for _ in range(STEPS + 1):
                damped = [
                    (page, BETA * rank)
                    for page, rank in sum_incoming_rank(shares, ranks).items()
                ]
                teleport = (1 - sum(amount for _, amount in damped)) / len(members)
                ranks = totals(damped + [(page, teleport) for page in members])
            yield from (
                (topic, *entry, entry[1] in members)
                for entry in top_k_entries(ranks, 100)
            )

    def hubs_and_authorities(self):
        def normalize(scores):
            return {
                page: score / max(scores.values()) for page, score in scores.items()
            }

        links = [(src, dst, 1) for src, dst in set(self.links) if src != dst]
        hubs = pages = {page: 1.0 for link in links for page in link[:2]}
        for _ in range(STEPS):
            authorities = normalize(sum_incoming_rank(links, hubs))
            hubs = normalize(
                sum_incoming_rank([(dst, src, 1) for src, dst, _ in links], authorities)
            )
        return (
            (page, hubs.get(page, 0.0), authorities.get(page, 0.0)) for page in pages
        )

    def _seeded(self, links, verdict):
        def propagate(seeds):
            ranks = initial = {
                page: (page in seeds) / len(self.catalog) for page in self.catalog
            }
            for _ in range(STEPS):
                incoming = sum_incoming_rank(uniform_shares(links), ranks)
                ranks = {
                    page: BETA * incoming.get(page, 0) + TAX * initial[page]
                    for page in initial
                }
            return ranks

        seeded = propagate(
            {page for page, label in self.verdicts.items() if label == verdict}
        )
        return (
            (p, rank, seeded[p], seeded[p] / rank)
            for p, rank in propagate(self.catalog).items()
        )

    def trust_ranks(self):
        return self._seeded(self.internal, "good")

    def distrust_ranks(self):
        return self._seeded([link[::-1] for link in self.internal], "spam")

    def spam_removal_effect(self):
        spam = {page for page, label in self.verdicts.items() if label == "spam"}
        clean_ranks = self._ranks(
            uniform_shares([link for link in self.links if not spam & set(link)])
        )
        for page, before in self.ranks.items():
            yield page, page in spam, before, (
                after := clean_ranks.get(page)
            ), after and after / before

    def link_exchange_signals(self):
        pairs = {(src, dst) for src, dst in self.internal if src != dst}
        undirected = pairs | {pair[::-1] for pair in pairs}
        targets = group_by_key(pairs)
        neighbors = group_by_key(undirected)
        for page in self.catalog:
            is_reciprocal = [(target, page) in pairs for target in targets[page]]
            is_triangle = [
                pair in undirected for pair in combinations(neighbors[page], 2)
            ]
            ratios = [
                sum(flags) / len(flags) if flags else None
                for flags in (is_reciprocal, is_triangle)
            ]
            yield page, len(neighbors[page]), sum(is_reciprocal), sum(
                is_triangle
            ), *ratios

    def top_pages_per_topic(self):
        for topic, members in self.members.items():
            ranks = {page: self.ranks[page] for page in members if page in self.ranks}
            for position, page, rank in top_k_entries(ranks, 10):
                title = self.catalog[page][0]
                share = rank / sum(ranks.values())
                yield topic, self.topics[topic], position, page, title, rank, share

    def topic_rank_flow(self):
        topics = defaultdict(lambda: [None], group_by_key(self.tags))
        flows = totals(
            (
                (src_topic, dst_topic),
                self.ranks[src] * share / len(topics[src]) / len(topics[dst]),
            )
            for src, dst, share in uniform_shares(self.links)
            if src in self.ranks
            for src_topic in topics[src]
            for dst_topic in topics[dst]
        )
        outflows = totals((src_topic, flow) for (src_topic, _), flow in flows.items())
        return ((*pair, flow, flow / outflows[pair[0]]) for pair, flow in flows.items())

    def anchor_text_ranking(self):
        phrases_by_page = group_by_key(
            (dst, (phrase, self.ranks.get(src, 0.0) * share))
            for (src, dst, share), row in zip(uniform_shares(self.links), self.rows)
            if (
                phrase := " ".join(re.findall(f"[^{TRIM_CHARS}]+", lower(row[2] or "")))
            )
        )
        for page, phrases in phrases_by_page.items():
            for position, phrase, weight in top_k_entries(totals(phrases), 3):
                yield page, position, phrase, len(group_by_key(phrases)[phrase]), weight

    def top_pages_by_week(self):
        valid_changes = sorted(
            (ts, change_id, (src, dst), action)
            for change_id, src, dst, action, ts, _ in self.changes
            if None not in (src, dst, ts) and action in ("add", "remove")
        )
        weeks = group_by_key(
            (ts.date() - timedelta(ts.weekday()), change)
            for ts, _, *change in valid_changes
        )
        last_action = dict.fromkeys(self.links, "add")
        for week_start, changes in weeks.items():
            last_action.update(changes)
            ranks = self._ranks(
                uniform_shares(
                    [pair for pair, action in last_action.items() if action == "add"]
                )
            )
            yield from ((week_start, *entry) for entry in top_k_entries(ranks, 10))
