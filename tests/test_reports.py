"""Report jobs checked against plain-Python versions over the collected input rows."""

import statistics
from datetime import date, timedelta

import pytest
from tradelens.operators.tagging import first_mentions
from tradelens.plans import  species, stages


def monday(ts):
    d = ts.date()
    return d - timedelta(days=d.weekday())


def month_start(ts):
    return date(ts.year, ts.month, 1)


def prev_month(d):
    return date(d.year - 1, 12, 1) if d.month == 1 else date(d.year, d.month - 1, 1)


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def tagged_rows(spark, data_dir):
    return species.species_adverts(spark, data_dir).select(
        "id", "url", "domain", "seller", "species", "ts", "price_usd").collect()


def test_new_species_per_domain_week(spark, data_dir):
    first = {}
    for r in tagged_rows(spark, data_dir):
        if r.ts is None or r.domain is None:
            continue
        k = (r.domain, r.species)
        if k not in first or (r.ts, r.id) < first[k][:2]:
            first[k] = (r.ts, r.id, r.url, r.seller)
    want = sorted((monday(ts), d, s, ts, url, seller) for (d, s), (ts, _, url, seller) in first.items())
    got = sorted(tuple(r) for r in species.new_species_per_domain_week(spark, data_dir).collect())
    assert got == want


def test_species_monthly_price_trend(spark, data_dir):
    groups = {}
    for r in tagged_rows(spark, data_dir):
        p = r.price_usd
        if r.ts is None or p is None or p != p or not (0 < p < float("inf")):
            continue
        groups.setdefault((r.species, month_start(r.ts)), []).append((p, r.seller))
    med = {k: statistics.median([p for p, _ in v]) for k, v in groups.items()}
    want = []
    for (s, m), v in groups.items():
        prices = [p for p, _ in v]
        prev = med.get((s, prev_month(m)))
        want.append((s, m, len(v), len({x for _, x in v if x is not None}), round(sum(prices) / len(prices), 6),
                     round(med[(s, m)], 6), round(min(prices), 6), round(max(prices), 6),
                     None if prev is None else round(prev, 6),
                     None if prev is None else round(med[(s, m)] / prev, 6)))
    got = [tuple(round(x, 6) if isinstance(x, float) else x for x in r)
           for r in species.species_monthly_price_trend(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_use_category_by_country(spark, data_dir):
    from tradelens.plans import stages as st

    cats = {}
    for r in st.build_catalogue(spark, data_dir).select("gbif_common_name", "main_category").collect():
        if r.gbif_common_name is not None and r.main_category is not None:
            cats.setdefault(r.gbif_common_name.lower(), set()).add(r.main_category)
    out = {}
    for r in species.species_adverts(spark, data_dir).select("id", "country", "species", "seller").collect():
        if r.country is None:
            continue
        for c in cats.get(r.species, ()):
            rec = out.setdefault((r.country, c), [set(), set(), set()])
            rec[0].add(r.id)
            rec[1].add(r.species)
            if r.seller is not None:
                rec[2].add(r.seller)
    want = sorted((k[0], k[1], len(a), len(b), len(c)) for k, (a, b, c) in out.items())
    got = sorted(tuple(r) for r in species.use_category_by_country(spark, data_dir).collect())
    assert got == want


def test_species_price_by_marketplace(spark, data_dir):
    per, overall = {}, {}
    for r in tagged_rows(spark, data_dir):
        p = r.price_usd
        if r.domain is None or p is None or p != p or not (0 < p < float("inf")):
            continue
        per.setdefault((r.species, r.domain), []).append((p, r.seller))
        overall.setdefault(r.species, []).append(p)
    want = []
    for (s, d), v in per.items():
        prices = [p for p, _ in v]
        m, sm = statistics.median(prices), statistics.median(overall[s])
        want.append((s, d, len(v), len({x for _, x in v if x is not None}), round(sum(prices) / len(prices), 6),
                     round(m, 6), round(sm, 6), round(m / sm, 6)))
    got = [tuple(round(x, 6) if isinstance(x, float) else x for x in r)
           for r in species.species_price_by_marketplace(spark, data_dir).collect()]
    assert sorted(got) == sorted(want)


def test_species_seller_concentration(spark, data_dir):
    counts = {}
    for r in tagged_rows(spark, data_dir):
        if r.seller is not None:
            per = counts.setdefault(r.species, {})
            per[r.seller] = per.get(r.seller, 0) + 1
    want = []
    for s, per in counts.items():
        n = sum(per.values())
        want.append((s, n, len(per), round(max(per.values()) / n, 6),
                     round(sum((c / n) ** 2 for c in per.values()), 6)))
    got = [tuple(round(x, 6) if isinstance(x, float) else x for x in r)
           for r in species.species_seller_concentration(spark, data_dir).collect()]
    assert sorted(got) == sorted(want)


def top_k_brute_force(counts, k):
    """Per group, the k items with the highest counts, ties by item: (group, rank, item, n)."""
    out = []
    groups = {}
    for (g, item), n in counts.items():
        groups.setdefault(g, []).append((item, n))
    for g, items in groups.items():
        for rank, (item, n) in enumerate(sorted(items, key=lambda x: (-x[1], x[0]))[:k], 1):
            out.append((g, rank, item, n))
    return out


def test_top_species_per_country(spark, data_dir):
    counts = {}
    for r in species.species_adverts(spark, data_dir).select("country", "species").collect():
        if r.country is not None:
            counts[(r.country, r.species)] = counts.get((r.country, r.species), 0) + 1
    got = sorted(tuple(r) for r in species.top_species_per_country(spark, data_dir).collect())
    assert got == sorted(top_k_brute_force(counts, 3))


def test_top_sellers_per_species(spark, data_dir):
    counts, totals = {}, {}
    for r in tagged_rows(spark, data_dir):
        if r.seller is not None:
            counts[(r.species, r.seller)] = counts.get((r.species, r.seller), 0) + 1
            totals[r.species] = totals.get(r.species, 0) + 1
    want = sorted((g, rank, item, n, round(n / totals[g], 6)) for g, rank, item, n in top_k_brute_force(counts, 5))
    got = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r)
                 for r in species.top_sellers_per_species(spark, data_dir).collect())
    assert got == want


def test_species_first_seen_and_rolling_counts(spark, data_dir):
    rows = [r for r in tagged_rows(spark, data_dir) if r.ts is not None]
    first, days = {}, {}
    for r in rows:
        if r.species not in first or (r.ts, r.id) < first[r.species][:2]:
            first[r.species] = (r.ts, r.id, r.domain, r.url)
        per_day = days.setdefault(r.species, {})
        per_day[r.ts.date()] = per_day.get(r.ts.date(), 0) + 1
    last = {}
    for r in rows:
        last[r.species] = max(last.get(r.species, r.ts), r.ts)
    want = sorted((s, ts, last[s], dom, url, len(days[s])) for s, (ts, _, dom, url) in first.items())
    assert sorted(tuple(r) for r in species.species_first_seen(spark, data_dir).collect()) == want
    want = sorted((s, d, n, sum(c for e, c in per.items() if 0 <= (d - e).days <= 6))
                  for s, per in days.items() for d, n in per.items())
    assert sorted(tuple(r) for r in species.rolling_species_counts(spark, data_dir).collect()) == want


def test_species_listing_stats(spark, data_dir):
    per = {}
    for r in stages.tag_listings(spark, data_dir).select("gbif_common_name", "seller", "domain", "price_usd").collect():
        if r.gbif_common_name is None:
            continue
        rec = per.setdefault(r.gbif_common_name.lower(), [0, set(), set(), []])
        rec[0] += 1
        if r.seller is not None:
            rec[1].add(r.seller)
        if r.domain is not None:
            rec[2].add(r.domain)
        if r.price_usd is not None and r.price_usd == r.price_usd:
            rec[3].append(r.price_usd)
    want = sorted((t, n, len(s), len(d), round(sum(p) / len(p), 6) if p else None,
                   round(min(p), 6) if p else None, round(max(p), 6) if p else None)
                  for t, (n, s, d, p) in per.items())
    got = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r)
                 for r in species.species_listing_stats(spark, data_dir).collect())
    assert got == want


def test_seller_species_breadth(spark, data_dir):
    rows = stages.tagged_species(spark, data_dir).select("seller", "species").collect()
    per = {}
    for r in rows:
        if r.seller is None:
            continue
        rec = per.setdefault(r.seller, [0, {}])
        rec[0] += 1
        if r.species is not None:
            rec[1][r.species] = rec[1].get(r.species, 0) + 1
    want = []
    for s, (n, sp) in per.items():
        top = min(sp.items(), key=lambda x: (-x[1], x[0]))[0] if sp else None
        want.append((s, n, sum(sp.values()), len(sp), top))
    got = sorted(tuple(r) for r in species.seller_species_breadth(spark, data_dir).collect())
    assert got == sorted(want)


def test_untagged_share_by_domain(spark, data_dir):
    per = {}
    for r in stages.tag_listings(spark, data_dir).select("domain", "title", "gbif_common_name").collect():
        rec = per.setdefault(r.domain, [0, 0, 0])
        rec[0] += 1
        rec[1] += r.gbif_common_name is None
        t = r.title
        rec[2] += t is None or t == "" or t.strip().lower() in ("none", "null")
    want = sorted((d, n, u, z, round(u / n, 6)) for d, (n, u, z) in per.items())
    got = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r)
                 for r in species.untagged_share_by_domain(spark, data_dir).collect())
    assert got == want


def test_species_use_exposure(spark, data_dir):
    uses = {}
    for r in stages.build_catalogue(spark, data_dir).select(
            "gbif_common_name", "main_category", "standardized_use_type").collect():
        if r.gbif_common_name is not None:
            uses.setdefault(r.gbif_common_name.lower(), set()).add((r.main_category, r.standardized_use_type))
    out = {}
    for r in species.species_adverts(spark, data_dir).select("id", "species", "seller").collect():
        for u in uses.get(r.species, ()):
            rec = out.setdefault(u, [set(), set(), set()])
            rec[0].add(r.id)
            rec[1].add(r.species)
            if r.seller is not None:
                rec[2].add(r.seller)
    want = sorted(((m, t, len(a), len(s), len(x)) for (m, t), (a, s, x) in out.items()), key=repr)
    got = sorted((tuple(r) for r in species.species_use_exposure(spark, data_dir).collect()), key=repr)
    assert got == want


def test_tagged_species_without_uses(spark, data_dir):
    english = stages.english_common_names(spark, data_dir).collect()
    keys = {}
    for r in english:
        if r.gbif_common_name is not None:
            keys.setdefault(r.gbif_common_name.lower(), set()).add(r.gbif_id)
    used = {r.gbif_id for r in stages.source(spark, data_dir, "taxon_uses").select("gbif_id").collect()
            if r.gbif_id is not None}
    out = {}
    for r in species.species_adverts(spark, data_dir).select("species", "seller").collect():
        ks = {k for k in keys.get(r.species, set()) if k is not None}
        if ks & used:
            continue
        rec = out.setdefault(r.species, [len(ks), 0, set()])
        rec[1] += 1
        if r.seller is not None:
            rec[2].add(r.seller)
    want = sorted((s, k, n, len(x)) for s, (k, n, x) in out.items())
    got = sorted(tuple(r) for r in species.tagged_species_without_uses(spark, data_dir).collect())
    assert got == want


def test_title_word_frequency(spark, data_dir):
    import re

    cur = stages.listing_current_state(spark, data_dir).select("url", "title")
    tagged_titles = {r.title for r in
                     first_mentions(cur, "title", stages.term_dictionary(spark, data_dir), "tag").collect()}
    per = {}
    for r in cur.collect():
        words = re.findall(r"[^\W]+", (r.title or "").lower())
        for w in words:
            rec = per.setdefault(w, [0, set(), set()])
            rec[0] += 1
            rec[1].add(r.url)
            if r.title not in tagged_titles:
                rec[2].add(r.url)
    want = sorted((w, n, len(a), len(u)) for w, (n, a, u) in per.items())
    got = sorted(tuple(r) for r in species.title_word_frequency(spark, data_dir).collect())
    assert got == want


def test_species_price_quantiles_within_rank_error(spark, data_dir):
    prices = {}
    for r in tagged_rows(spark, data_dir):
        p = r.price_usd
        if p is not None and p == p and p > 0:
            prices.setdefault(r.species, []).append(p)
    got = {r.species: r for r in species.species_price_quantiles(spark, data_dir).collect()}
    assert set(got) == set(prices)
    for s, ps in prices.items():
        ps.sort()
        n = len(ps)
        row = got[s]
        assert row.n_prices == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(ps) if x == v]
            assert ranks, (s, q, v)
            # Ranks are 1-based; one rank of slack covers the rounding of q * n.
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (s, q, v)
