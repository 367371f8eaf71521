"""Company groups against union-find and end owners against a breadth-first search, on made-up partners."""

import random
from collections import defaultdict

import pytest

from cadastre.operators.ownership import economic_groups, read_ownership, ultimate_owners
from cadastre.session import new_work_dir

SCHEMA = "cnpj_basico string, identificador_socio string, cnpj_cpf_socio string, nome_socio_razao_social string"


def case(seed, companies=60, partners=80):
    rng = random.Random(seed)
    keys = sorted(f"{n:08d}" for n in rng.sample(range(10**8), companies))
    rows = []
    for _ in range(partners):
        kind = rng.choice("12223")
        document = f"{rng.choice([*keys, '88888888'])}000199" if kind == "1" else rng.choice([None, *(f"***{n}**" for n in range(100_000, 100_012))])
        rows.append((rng.choice([*keys, "99999999"]), kind, rng.choice([document, document, "short"]), rng.choice(["ANA", "RUI", ""])))
    # A chain, a circle, a company that owns itself, and repeated rows.
    rows += [(keys[i + 1], "1", f"{keys[i]}000199", "OWNER") for i in range(8)] + [(keys[0], "1", f"{keys[8]}000199", "OWNER")]
    rows += [(keys[20], "1", f"{keys[20]}000199", "ITSELF"), (keys[0], "3", None, "ABROAD")] + rows[:10]
    return keys, rows


@pytest.fixture(scope="module", params=[1, 2])
def network(request, spark):
    keys, rows = case(request.param)
    companies = spark.createDataFrame([(k,) for k in keys], "cnpj_basico string")
    folder = new_work_dir(spark, "ownership")
    return keys, rows, read_ownership(companies, spark.createDataFrame(rows, SCHEMA), folder), folder


def owned_by(keys, rows):
    return {(d[:8], k) for k, kind, d, _ in rows if {k, (d or "")[:8]} <= set(keys) and kind == "1" and len(d) == 14}


def test_groups_equal_union_find(network):
    keys, rows, ownership, folder = network
    parent = {k: k for k in keys}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    links, persons = owned_by(keys, rows), defaultdict(list)
    for k, kind, document, name in rows:
        if k in parent and kind == "2" and document and name:
            persons[document, name].append(k)
    for a, b in [*links, *((ks[0], k) for ks in persons.values() for k in ks)]:
        low, high = sorted([root(a), root(b)])
        parent[high] = low
    roots = [root(k) for k in keys]
    got = economic_groups(ownership, folder).collect()
    assert sorted(map(tuple, got)) == [(k, r, roots.count(r)) for k, r in zip(keys, roots)]


def test_end_owners_equal_a_search(network):
    keys, rows, ownership, folder = network
    owners, want = defaultdict(set), {}
    for owner, owned in owned_by(keys, rows):
        owners[owned].add(owner)
    for key in keys:
        level, seen, layer = 1, set(), {key}
        while layer:
            for k, *person in rows:
                if k in layer and person[0] in "23":
                    want.setdefault((key, *person), level)
            seen |= layer
            layer = {o for k in layer for o in owners[k]} - seen
            level += 1
    got = ultimate_owners(ownership, folder).collect()
    assert len(got) == len(want) and {tuple(r)[:4]: r.nivel for r in got} == want


def test_no_companies_no_groups(spark):
    folder = new_work_dir(spark, "ownership")
    ownership = read_ownership(spark.createDataFrame([], "cnpj_basico string"), spark.createDataFrame([], SCHEMA), folder)
    assert economic_groups(ownership, folder).count() == ultimate_owners(ownership, folder).count() == 0
