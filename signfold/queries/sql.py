"""DuckDB SQL fragments used to define the expected result of each query.

Each subquery is a parenthesised SELECT, so it can be used in place of a table. The SQL favours
obvious correctness on small data over performance, and shares no logic with the Spark code.
"""

SIGN = "(CASE WHEN NOT isnan(weight) AND weight >= 0 THEN 1 ELSE -1 END)::TINYINT"
IS_POSITIVE = "(NOT isnan(weight) AND weight > 0)"
SAME_CLUSTER = "(src_cluster = dst_cluster)"
AGREES = f"(CASE WHEN {SAME_CLUSTER} THEN {IS_POSITIVE} ELSE weight < 0 END)"
CONTRADICTED = f"((sign = 1) <> {SAME_CLUSTER})"

BUCKET_WIDTH = "(2::DOUBLE / 13)"
FIVE_TRIALS = f"""(
    SELECT t::INT AS trial, 42 + t AS seed, {BUCKET_WIDTH} AS width FROM range(5) AS r(t))"""


def edges(table: str) -> str:
    """Select rows with non-null endpoints, default null weights to 1 and add ``sign``."""
    return f"""(
    SELECT *, {SIGN} AS sign
    FROM (SELECT * REPLACE (coalesce(weight, 1) AS weight) FROM {table})
    WHERE src IS NOT NULL AND dst IS NOT NULL)"""


def endpoints(graph: str) -> str:
    """Select one ``id`` row per edge endpoint."""
    return f"(SELECT unnest([src, dst]) AS id FROM {graph})"


def vertices(graph: str) -> str:
    """Select the distinct edge endpoints."""
    return f"(SELECT DISTINCT id FROM {endpoints(graph)})"


def pairs(graph: str) -> str:
    """Select the distinct undirected edges, excluding self-loops."""
    return f"""(
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM {graph} WHERE src <> dst)"""


def members(ids: str, labels: str) -> str:
    """Select ``(id, cluster_id)`` for the given ids, defaulting missing labels to the id."""
    return f"""(
    SELECT id, coalesce(cluster_id, id) AS cluster_id FROM {ids} LEFT JOIN {labels} USING (id))"""


def labelled_edges(graph: str, labels: str) -> str:
    """Add ``src_cluster`` and ``dst_cluster`` to each edge, defaulting to the endpoint ids."""
    return f"""(
    WITH known AS MATERIALIZED (FROM {labels})
    SELECT e.*, coalesce(a.cluster_id, src) AS src_cluster,
           coalesce(b.cluster_id, dst) AS dst_cluster
    FROM {graph} e LEFT JOIN known a ON a.id = src LEFT JOIN known b ON b.id = dst)"""


def sizes(labels: str) -> str:
    """Select ``(cluster_id, size)`` for each cluster."""
    return f"(SELECT cluster_id, count(*) AS size FROM {labels} GROUP BY cluster_id)"


def top_ten_clusters(labels: str) -> str:
    """Select ``(place, cluster_id, size)`` for the ten largest clusters."""
    return f"""(
    SELECT (row_number() OVER (ORDER BY size DESC, cluster_id))::INT AS place, cluster_id, size
    FROM {sizes(labels)} QUALIFY place <= 10)"""


def scores(graph: str, assignments: str, group_col: str) -> str:
    """Compute sizes and costs of complete assignments given as ``(group_col, id, cluster_id)``."""
    return f"""(
    SELECT *, n_cluster_pairs + n_edges - 2 * n_inside AS complete_cost
    FROM (
        SELECT {group_col}, sum(size)::BIGINT AS n_vertices, count(*) AS n_clusters,
               max(size) AS max_size, sum(size * (size - 1) // 2)::BIGINT AS n_cluster_pairs
        FROM (SELECT {group_col}, count(*) AS size FROM {assignments} GROUP BY {group_col}, cluster_id) GROUP BY {group_col})
    JOIN (
        SELECT {group_col}, count(*) AS n_edges, count(*) FILTER ({SAME_CLUSTER}) AS n_inside,
               count(*) FILTER ({CONTRADICTED}) AS signed_cost,
               count(*) FILTER ({AGREES}) / count(*) AS agreement
        FROM (
            SELECT a.{group_col}, e.*, a.cluster_id AS src_cluster, b.cluster_id AS dst_cluster
            FROM {graph} e JOIN {assignments} a ON a.id = src
            JOIN {assignments} b ON b.id = dst AND b.{group_col} = a.{group_col})
        GROUP BY {group_col}) USING ({group_col}))"""


def md5_ranked(rows: str) -> str:
    """Add a ``rank`` column derived from the MD5 hash of ``seed`` and ``id``."""
    return f"""(
    SELECT *, ('0x' || md5(seed || ':' || id)[:13])::BIGINT / pow(2, 52) AS rank FROM {rows})"""


def murmur_ranked(rows: str) -> str:
    """Add a ``rank`` column derived from the MurmurHash3 hash of ``seed`` and ``id``."""

    def multiply_uint32(expr: str, factor: int) -> str:
        return f"(({expr})::HUGEINT * {factor} % {2**32})"

    def rotate_left(expr: str, bits: int) -> str:
        return f"({multiply_uint32(expr, 2**bits)} + ({expr} >> {32 - bits}))"

    def xor_shift(expr: str, bits: int) -> str:
        return f"xor({expr}, {expr} >> {bits})"

    block = "if(length(rest) = 1, ascii(rest), ascii(rest) * 65536 + ascii(rest[2]))"
    xored_hash = f"xor(h, {multiply_uint32(rotate_left(multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593)})"
    mixed_hash = f"({rotate_left(xored_hash, 13)} * 5 + {0xE6546B64}) % {2**32}"
    final_hash = xor_shift("xor(h, length(seed || ':' || id))", 16)
    final_hash = xor_shift(
        multiply_uint32(
            xor_shift(multiply_uint32(final_hash, 0x85EBCA6B), 13), 0xC2B2AE35
        ),
        16,
    )
    return f"""(
    WITH RECURSIVE hashing AS (
        SELECT *, seed || ':' || id AS rest, {0xF7CA7FD2}::HUGEINT AS h FROM {rows}
        UNION ALL
        SELECT * REPLACE (rest[3:] AS rest, if(length(rest) = 1, {xored_hash}, {mixed_hash}) AS h)
        FROM hashing WHERE rest <> '')
    SELECT * EXCLUDE (rest, h), ({final_hash} % {2**31})::DOUBLE / {2**31 - 1} AS rank
    FROM hashing WHERE rest = '')"""


def bucket_sweeps(
    graph: str, rank_fn=md5_ranked, trials: str = FIVE_TRIALS, n_buckets: int = 7
) -> str:
    """Select ``(trial, id, cluster_id)`` after a bucket sweep per ``(trial, seed, width)`` row."""
    bucket_ctes = "".join(
        f""",
    choices_{bucket} AS MATERIALIZED (
        SELECT u.trial, u.id AS chooser, v.cluster_id AS choice
        FROM votes JOIN state_{bucket} u ON u.id = src
        JOIN state_{bucket} v ON v.id = dst AND v.trial = u.trial
        WHERE u.bucket = {bucket}
        GROUP BY u.trial, u.id, v.cluster_id HAVING sum(sign) >= 0
        QUALIFY row_number() OVER (
            PARTITION BY u.trial, u.id ORDER BY sum(sign) DESC, v.cluster_id) = 1),
    state_{bucket + 1} AS MATERIALIZED (
        SELECT s.trial, id, bucket, coalesce(choice, cluster_id) AS cluster_id
        FROM state_{bucket} s
        LEFT JOIN choices_{bucket} c ON c.trial = s.trial AND chooser = cluster_id)"""
        for bucket in range(n_buckets)
    )
    trial_vertices = f"(FROM {vertices('votes')}, {trials})"
    return f"""(
    WITH votes AS MATERIALIZED (FROM {graph}),
    state_0 AS MATERIALIZED (
        SELECT trial, id, floor(rank / width) AS bucket, id AS cluster_id
        FROM {rank_fn(trial_vertices)}){bucket_ctes}
    SELECT trial, id, cluster_id FROM state_{n_buckets})"""


def lowest_cost_trial(
    graph: str, assignments: str, cost_col: str = "signed_cost"
) -> str:
    """Select the ``(trial, id, cluster_id)`` rows of the earliest trial with the lowest cost."""
    return f"""(
    WITH tried AS MATERIALIZED (FROM {assignments})
    FROM tried WHERE trial = (
        SELECT trial FROM {scores(graph, "tried", "trial")} ORDER BY {cost_col}, trial LIMIT 1))"""


def random_order(ids: str) -> str:
    """Select ``(trial, id, rank)`` for a single trial with seed 42."""
    return md5_ranked(f"(SELECT 0 AS trial, 42 AS seed, id FROM {ids})")


def pivot_labels(graph: str, ranks: str) -> str:
    """Compute ``(trial, id, cluster_id)`` by pivot clustering in ``(trial, id, rank)`` rank order."""
    arcs = f"""(
        SELECT DISTINCT least(a.turn, b.turn) AS early, greatest(a.turn, b.turn) AS late
        FROM {graph} JOIN visits a ON a.id = src JOIN visits b ON b.id = dst AND b.trial = a.trial
        WHERE src <> dst AND {IS_POSITIVE})"""
    return f"""(
    WITH visits AS MATERIALIZED (FROM {visit_order(ranks)}) FROM {pivot_labels_from_arcs("visits", arcs)})"""


def visit_order(ranks: str) -> str:
    """Select ``(trial, id, turn)``, where ``turn`` is the visit position, unique across trials."""
    return f"(SELECT trial, id, row_number() OVER (ORDER BY trial, rank, id) AS turn FROM {ranks})"


def pivot_labels_from_arcs(visits: str, arcs: str) -> str:
    """Compute `pivot_labels` from `visit_order` and neighbours' ``(early, late)`` positions."""
    return f"""(
    WITH RECURSIVE arcs AS MATERIALIZED (SELECT early, late FROM {arcs}),
    undecided AS (
        SELECT 0 AS step, early, late FROM arcs
        UNION ALL (
            WITH taken AS (
                SELECT late FROM undecided WHERE early NOT IN (SELECT late FROM undecided))
            SELECT step + 1, early, late FROM undecided
            WHERE early NOT IN (FROM taken) AND late NOT IN (FROM taken))),
    covered AS (
        SELECT a.late FROM undecided a
        ANTI JOIN undecided b ON b.step = a.step AND b.late = a.early),
    joined AS (
        SELECT late, min(early) AS early FROM arcs WHERE early NOT IN (FROM covered) GROUP BY late)
    SELECT v.trial, v.id, coalesce(p.id, v.id) AS cluster_id
    FROM {visits} v LEFT JOIN joined ON late = v.turn LEFT JOIN {visits} p ON p.turn = early)"""


def components(graph: str, ids: str) -> str:
    """Compute connected components as ``(id, cluster_id)``, labelled by smallest reachable id."""
    return f"""(
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([src, dst]) AS here, unnest([dst, src]) AS there FROM {graph}),
    reach(id, cluster_id) USING KEY (id) AS (
        SELECT id, id FROM {ids}
        UNION ALL
        SELECT there, min(fresh.cluster_id)
        FROM reach fresh JOIN links ON here = fresh.id
        JOIN recurring.reach so_far ON so_far.id = there
        WHERE fresh.cluster_id < so_far.cluster_id GROUP BY there)
    FROM reach)"""


def parsed_lines(lines: str) -> str:
    """Parse each ``line`` into edge fields and add ``is_blank``. Malformed fields become null."""

    def extract_field(position: int) -> str:
        return f"trim(split_part(line, ',', {position}), e' \\t\\r')"

    def parse_field(position: int, pattern: str, data_type: str) -> str:
        text = extract_field(position)
        return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {data_type}), NULL)"

    float_pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"
    return f"""(
    SELECT *, trim(line, e' \\t\\r') = '' AS is_blank,
           {parse_field(1, "[+-]?[0-9]+", "BIGINT")} AS src, {parse_field(2, "[+-]?[0-9]+", "BIGINT")} AS dst,
           if({extract_field(3)} = '', 1, {parse_field(3, float_pattern, "DOUBLE")}) AS weight
    FROM {lines})"""


SIGNED_GRAPH = edges("signed_edges")
SOCIAL_GRAPH = edges("(SELECT *, 1::DOUBLE AS weight FROM friend_edges)")
SOCIAL_PAIRS = pairs(SOCIAL_GRAPH)
REGISTERED_OR_SIGNED = f"(SELECT id FROM vertices UNION FROM {vertices(SIGNED_GRAPH)})"

WEIGHTED_FILE_EDGES = edges(
    f"(SELECT src, dst, weight FROM {parsed_lines('edge_lines')} WHERE weight IS NOT NULL)"
)
UNWEIGHTED_FILE_EDGES = edges(
    f"(SELECT src, dst, 1::DOUBLE AS weight FROM {parsed_lines('edge_lines')})"
)
PART_LINES = """(
    FROM result_lines
    WHERE file_name LIKE 'part-%' AND file_name NOT LIKE '%.crc' AND file_name NOT LIKE '%/%')"""

CURRENT_LABELS = """(
    SELECT id, min(cluster_id) AS cluster_id FROM cluster_labels
    WHERE id IS NOT NULL AND cluster_id IS NOT NULL GROUP BY id)"""
NON_NULL_LABELS = "(FROM clusterings WHERE id IS NOT NULL AND cluster_id IS NOT NULL)"
SUBMITTED_LABELS = f"(SELECT solution, id, min(cluster_id) AS cluster_id FROM {NON_NULL_LABELS} GROUP BY ALL)"

NET_PAIRS = f"""(
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) FILTER (sign = 1) AS n_pos,
           count(*) FILTER (sign = -1) AS n_neg, sign(sum(sign))::TINYINT AS sign
    FROM {SIGNED_GRAPH} WHERE src <> dst GROUP BY 1, 2)"""

CHANGES = edges("(SELECT DISTINCT * FROM edge_changes)")
CHANGED_GRAPH = f"""(
    SELECT src, dst, weight, sign FROM {SIGNED_GRAPH} ANTI JOIN {CHANGES} USING (src, dst)
    UNION ALL
    SELECT src, dst, weight, sign FROM {CHANGES}
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT removed)"""


def clustering_validation(graph: str, entries: str, solutions: str) -> str:
    """Select ``(solution, valid, failed_check, cost)``. Entries with nulls are malformed."""
    return f"""(
    WITH judged AS MATERIALIZED (FROM {graph}), entries AS MATERIALIZED (FROM {entries}),
    ids AS MATERIALIZED (FROM {vertices("judged")}),
    checked AS (
        SELECT solution, CASE
            WHEN solution IN (SELECT solution FROM entries WHERE id IS NULL OR cluster_id IS NULL)
                THEN 'malformed'
            WHEN solution IN (
                SELECT solution FROM entries GROUP BY solution, id HAVING count(*) > 1)
                THEN 'duplicate_assignments'
            WHEN (SELECT list(id ORDER BY id) FROM entries e WHERE e.solution = n.solution)
                IS DISTINCT FROM (SELECT list(id ORDER BY id) FROM ids)
                THEN 'coverage_gaps' END AS failed_check
        FROM {solutions} n),
    passed AS (FROM entries JOIN checked USING (solution) WHERE failed_check IS NULL)
    SELECT solution, failed_check IS NULL AS valid, failed_check,
           if(valid, coalesce(complete_cost, 0), NULL) AS cost
    FROM checked LEFT JOIN {scores("judged", "passed", "solution")} USING (solution))"""


def matching_validation(graph: str, entries: str, solutions: str) -> str:
    """Select ``(solution, valid, failed_check, size)``. Entries with nulls are malformed."""
    return f"""(
    WITH entries AS MATERIALIZED (SELECT *, list_sort([src, dst]) AS pair FROM {entries}),
    checked AS (
        SELECT solution, CASE
            WHEN solution IN (SELECT solution FROM entries WHERE src IS NULL OR dst IS NULL)
                THEN 'malformed'
            WHEN solution IN (
                SELECT solution FROM entries GROUP BY solution, pair HAVING count(*) > 1)
                THEN 'duplicate_matches'
            WHEN solution IN (
                SELECT solution FROM entries
                ANTI JOIN (SELECT list_sort([src, dst]) AS pair FROM {graph}) USING (pair))
                THEN 'foreign_matches'
            WHEN solution IN (
                SELECT solution FROM (SELECT solution, unnest(pair) AS id FROM entries)
                GROUP BY solution, id HAVING count(*) > 1)
                THEN 'overmatched_vertices' END AS failed_check
        FROM {solutions})
    SELECT solution, failed_check IS NULL AS valid, failed_check,
           if(valid, (SELECT count(*) FROM entries e WHERE e.solution = c.solution), NULL) AS size
    FROM checked c)"""
