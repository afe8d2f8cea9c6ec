import random

from pyspark.sql import Row

from loanbook.operators.chains import chain_walks


def brute_force(pointers: dict[int, int | None], cap: int):
    out = {}
    for start in pointers:
        node, depth = start, 1
        while depth < cap and pointers[node] is not None and pointers[node] in pointers:
            node = pointers[node]
            depth += 1
        prev = pointers[node]
        saturated = depth == cap and prev is not None
        dangling = not saturated and prev is not None
        out[start] = (node, depth, saturated, dangling)
    return out


def graph(seed: int, n: int = 60):
    rnd = random.Random(seed)
    ptr = {}
    for i in range(1, n + 1):
        roll = rnd.random()
        if roll < 0.25:
            ptr[i] = None
        elif roll < 0.35:
            ptr[i] = 1000 + i  # names no loan
        elif roll < 0.45 and i > 1:
            ptr[i] = i  # points at itself
        else:
            ptr[i] = rnd.randint(1, n)
    ptr[n + 1], ptr[n + 2] = n + 2, n + 1  # two loans pointing at each other
    for i in range(n + 3, n + 20):
        ptr[i] = i - 1  # a long chain
    return ptr


def test_pointer_doubling_matches_walk(spark):
    for seed in range(3):
        ptr = graph(seed)
        df = spark.createDataFrame([Row(contract_id=k, id_prev_contract=v) for k, v in ptr.items()],
                                   "contract_id bigint, id_prev_contract bigint")
        for cap in (1, 2, 3, 7, 10, 16):
            got = {r["contract_id"]: (r["root_id"], r["depth"], r["saturated"], r["dangling"])
                   for r in chain_walks(df, cap).collect()}
            assert got == brute_force(ptr, cap), (seed, cap)


def test_larger_cap_never_shrinks_the_longest_chain(spark):
    ptr = graph(7)
    df = spark.createDataFrame([Row(contract_id=k, id_prev_contract=v) for k, v in ptr.items()],
                               "contract_id bigint, id_prev_contract bigint")
    depths = [chain_walks(df, cap).agg({"depth": "max"}).first()[0] for cap in (2, 5, 10, 20)]
    assert depths == sorted(depths)
