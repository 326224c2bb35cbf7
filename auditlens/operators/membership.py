"""Role membership: transitive closure of grants, group flags, teams.

Membership is reflexive (every role belongs to itself) and transitive over the recorded
``role_grants`` edges (member belongs to role). Superuser status adds nothing.

The closure over all names is found by path doubling (:func:`close_grants`), in about as many rounds as the
longest chain of grants has binary digits.

Membership in a few roles is found by semi-naive iteration: starting from reflexive seed pairs for the
roles asked about, each round joins the newest pairs to the edge table, keeps only pairs not
seen before, and checkpoints them to the shared checkpoint folder, so lineage stays short and
a lost executor recomputes at most one round. The loop ends when a round adds nothing, which
also ends it on cyclic input. The work is proportional to the size of the answer, and asking
only about a few target roles (the group roles, the teams) costs only those targets' members.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import DBMANAGER_GROUP, INSTRUCTOR_GROUP, MEMBER_GROUPS, STUDENT_GROUP, TEAM_GROUP
from auditlens.session import checkpoint_root


def all_role_names(role_base: DataFrame, server_roles: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Every name the registry, the server or a grant mentions, once: column ``name``."""
    return (role_base.select(F.col("role_name").alias("name"))
            .unionByName(server_roles.select(F.col("role_name").alias("name")))
            .unionByName(role_grants.select(F.col("member_name").alias("name")))
            .unionByName(role_grants.select(F.col("role_name").alias("name")))
            .where(F.col("name").isNotNull())
            .distinct())


def _edges(role_grants: DataFrame) -> DataFrame:
    return (role_grants.where(F.col("member_name").isNotNull() & F.col("role_name").isNotNull())
            .select(F.col("member_name").alias("_member"), F.col("role_name").alias("_via"))
            .distinct())


# Rounds between reliable checkpoints of the newest pairs; between them, rounds are kept in
# memory (spilling to disk) and a lost block is rebuilt from at most this many joins.
CHECKPOINT_EVERY = 4
# Chains of grants longer than this are followed by path doubling instead of one grant a round, as the plan of a
# round holds those of all rounds before it.
LONG_CHAIN = 6

PAIR = ["member_name", "role_name"]


def _chained(first: DataFrame, second: DataFrame) -> DataFrame:
    """Distinct pairs that lead from a member in ``first`` to a role in ``second`` over a name both share."""
    return (first.select("member_name", F.col("role_name").alias("_via"))
            .join(second.select(F.col("member_name").alias("_via"), "role_name"), "_via")
            .select(*PAIR).distinct())


def close_grants(role_grants: DataFrame, names: DataFrame) -> DataFrame:
    """Every (member_name, role_name) between the names in ``names.name``, which must cover those in the grants.

    A round knows all pairs fewer than 2^k grants apart and finds those exactly 2^k apart; a pair at a distance between
    2^k and 2^(k+1) is one of the former followed by one of the latter. No pair is kept twice, and the search ends,
    on cyclic grants too, when no two names are 2^k apart.
    """
    checkpoint_root(role_grants.sparkSession)
    exactly = _edges(role_grants).where("_member != _via").toDF(*PAIR)
    parts = [names.select(F.col("name").alias("member_name"), F.col("name").alias("role_name")).unionByName(exactly).checkpoint()]
    while True:
        known = reduce(DataFrame.unionByName, parts)
        exactly = _chained(exactly, exactly).join(known, PAIR, "left_anti").checkpoint()
        if exactly.isEmpty():
            return known
        parts.append(_chained(known, exactly).join(known, PAIR, "left_anti").checkpoint())


def reach_roles(role_grants: DataFrame, targets: DataFrame) -> DataFrame:
    """All (member_name, role_name) with role_name in ``targets`` and member_name belonging to it.

    ``targets`` has one column ``role_name``. Membership includes the reflexive pair and every
    chain of one or more grants. Each round's new pairs are persisted, every
    ``CHECKPOINT_EVERY``-th round is checkpointed, and the answer is checkpointed once at the
    end, so its lineage is cut and the round caches are released.
    """
    spark = role_grants.sparkSession
    checkpoint_root(spark)
    edges = _edges(role_grants).persist(StorageLevel.MEMORY_AND_DISK)
    seeds = (targets.where(F.col("role_name").isNotNull()).select("role_name").distinct()
             .select(F.col("role_name").alias("member_name"), "role_name"))
    parts = [seeds]
    cached = [edges]
    frontier = seeds
    rounds = 0
    while True:
        rounds += 1
        seen = reduce(DataFrame.unionByName, parts)
        step = (frontier.join(edges, frontier["member_name"] == edges["_via"])
                .select(F.col("_member").alias("member_name"), F.col("role_name"))
                .distinct()
                .join(seen, ["member_name", "role_name"], "left_anti"))
        if rounds % CHECKPOINT_EVERY == 0:
            step = step.checkpoint()
            found = not step.isEmpty()
        else:
            step = step.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(step)
            found = step.count() > 0
        if not found:
            break
        parts.append(step)
        frontier = step
        if rounds == LONG_CHAIN:
            names = edges.select(F.explode(F.array("_member", "_via")).alias("name")).distinct()
            parts.append(_chained(close_grants(role_grants, names), frontier)
                         .join(reduce(DataFrame.unionByName, parts), PAIR, "left_anti"))
            break
    result = reduce(DataFrame.unionByName, parts).checkpoint()
    for df in cached:
        df.unpersist()
    return result


def membership_closure(role_base: DataFrame, role_grants: DataFrame, server_roles: DataFrame) -> DataFrame:
    """Every (member_name, role_name) pair for which membership holds, over every known name."""
    return close_grants(role_grants, all_role_names(role_base, server_roles, role_grants))


def refresh_closure(closure: DataFrame, old_grants: DataFrame, new_grants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The closure after a change of grants, and the pairs ``gained`` or ``lost`` (``member_name, role_name, change``).

    Only roles that belonged to one whose own grants changed can gain or lose anything, so only their memberships
    are followed anew; all others are taken over.
    """
    old, new = (g.select("member_name", "role_name").distinct() for g in (old_grants, new_grants))
    moved = old.exceptAll(new).unionByName(new.exceptAll(old)).select(F.col("member_name").alias("role_name")).distinct()
    affected = closure.join(moved, "role_name", "left_semi").select("member_name").distinct().checkpoint()
    # followed upwards: the same search with every grant turned round
    turned = new.select(F.col("role_name").alias("member_name"), F.col("member_name").alias("role_name"))
    after = (reach_roles(turned, affected.select(F.col("member_name").alias("role_name")))
             .select(F.col("role_name").alias("member_name"), F.col("member_name").alias("role_name")))
    before = closure.join(affected, "member_name", "left_semi")
    pair = ["member_name", "role_name"]
    changes = (after.join(before, pair, "left_anti").withColumn("change", F.lit("gained"))
               .unionByName(before.join(after, pair, "left_anti").withColumn("change", F.lit("lost"))))
    return closure.join(affected, "member_name", "left_anti").select(*pair).unionByName(after.select(*pair)), changes


def group_memberships(role_grants: DataFrame, groups: Iterable[str] = MEMBER_GROUPS) -> DataFrame:
    """(member_name, role_name) for the given group roles only."""
    spark = role_grants.sparkSession
    targets = spark.createDataFrame([(g,) for g in groups], "role_name string")
    return reach_roles(role_grants, targets)


def member_groups(role_grants: DataFrame) -> DataFrame:
    """One row per name that belongs to at least one group role, with a flag per group.

    Columns: ``name, in_student, in_instructor, in_dbmanager, in_team``.
    """
    gm = group_memberships(role_grants)
    return gm.groupBy(F.col("member_name").alias("name")).agg(
        F.bool_or(F.col("role_name") == STUDENT_GROUP).alias("in_student"),
        F.bool_or(F.col("role_name") == INSTRUCTOR_GROUP).alias("in_instructor"),
        F.bool_or(F.col("role_name") == DBMANAGER_GROUP).alias("in_dbmanager"),
        F.bool_or(F.col("role_name") == TEAM_GROUP).alias("in_team"),
    )


def registered_users(role_base: DataFrame) -> DataFrame:
    """Registry rows of users (not teams)."""
    return role_base.where(~F.col("is_team"))


def registered_teams(role_base: DataFrame) -> DataFrame:
    return role_base.where(F.col("is_team"))


def user_group_flags(role_base: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Registered users with ``is_student, is_instructor, is_dbmanager, has_group_role``.

    A flag needs both a registered non-team row and membership in the group role.
    ``has_group_role`` is the OR of the three user flags.
    """
    groups = member_groups(role_grants)
    users = registered_users(role_base)
    joined = users.join(groups, users["role_name"] == groups["name"], "left")
    def flag(c: str):
        return F.coalesce(F.col(c), F.lit(False))

    return joined.select(
        *[users[c] for c in users.columns],
        flag("in_student").alias("is_student"),
        flag("in_instructor").alias("is_instructor"),
        flag("in_dbmanager").alias("is_dbmanager"),
    ).withColumn("has_group_role", F.col("is_student") | F.col("is_instructor") | F.col("is_dbmanager"))


def students(role_base: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Names of current students: registered non-team roles that belong to the student group."""
    members = group_memberships(role_grants, [STUDENT_GROUP]).select(F.col("member_name").alias("user_name"))
    users = registered_users(role_base).select(F.col("role_name").alias("user_name"))
    return users.join(members, "user_name", "left_semi")


def role_flags(names: DataFrame, role_base: DataFrame, role_grants: DataFrame,
               server_roles: DataFrame) -> DataFrame:
    """Every registry, group and server-capability flag for each distinct name in ``names.name``.

    Unknown names get false flags and a null schema; names that are null are dropped.
    """
    n = names.where(F.col("name").isNotNull()).select("name").distinct()
    rb = role_base.select(F.col("role_name").alias("name"), "is_team", "schema_name")
    groups = member_groups(role_grants)
    sr = server_roles.select(F.col("role_name").alias("name"), "is_superuser", "can_create_role",
                             "can_create_db", "can_login", F.lit(True).alias("_on_server"))
    j = n.join(rb, "name", "left").join(groups, "name", "left").join(sr, "name", "left")
    false = F.lit(False)
    known = F.col("is_team").isNotNull()
    is_user = known & ~F.col("is_team")
    return j.select(
        "name",
        known.alias("is_known"),
        is_user.alias("is_user"),
        (known & F.col("is_team")).alias("is_team"),
        "schema_name",
        (is_user & F.coalesce(F.col("in_student"), false)).alias("is_student"),
        (is_user & F.coalesce(F.col("in_instructor"), false)).alias("is_instructor"),
        (is_user & F.coalesce(F.col("in_dbmanager"), false)).alias("is_dbmanager"),
        F.coalesce(F.col("in_student") | F.col("in_instructor") | F.col("in_dbmanager") | F.col("in_team"),
                   false).alias("has_group_role"),
        F.coalesce(F.col("_on_server"), false).alias("is_server_role"),
        F.coalesce(F.col("is_superuser"), false).alias("is_superuser"),
        F.coalesce(F.col("can_create_role"), false).alias("can_create_role"),
        F.coalesce(F.col("can_create_db"), false).alias("can_create_db"),
        F.coalesce(F.col("can_login"), false).alias("can_login"),
    )


def team_members(role_base: DataFrame, role_grants: DataFrame) -> DataFrame:
    """(team_name, member_name) for registered users in registered teams, nested teams included."""
    teams = registered_teams(role_base).select("role_name")
    reach = reach_roles(role_grants, teams)
    users = registered_users(role_base).select(F.col("role_name").alias("member_name"))
    return (reach.where(F.col("member_name") != F.col("role_name"))
            .join(users, "member_name", "left_semi")
            .select(F.col("role_name").alias("team_name"), "member_name"))


def team_summary(role_base: DataFrame, role_grants: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every registered team with its registered member count (0 when empty)."""
    members = team_members(role_base, role_grants) if members is None else members
    counts = members.groupBy("team_name").agg(F.count(F.lit(1)).alias("member_count"))
    teams = registered_teams(role_base).select(F.col("role_name").alias("team_name"), "full_name",
                                               "schema_name", "extra_info")
    return (teams.join(counts, "team_name", "left")
            .select("team_name", "full_name", "schema_name", "extra_info",
                    F.coalesce(F.col("member_count"), F.lit(0).cast("bigint")).alias("member_count")))


def team_member_check(pairs: DataFrame, role_base: DataFrame, role_grants: DataFrame) -> DataFrame:
    """For each distinct (student_name, team_name): 'true', 'false', 'not_student' or 'not_team'."""
    p = pairs.select("student_name", "team_name").distinct()
    studs = students(role_base, role_grants).select(F.col("user_name").alias("student_name"),
                                                   F.lit(True).alias("_is_student"))
    teams = registered_teams(role_base).select(F.col("role_name").alias("team_name"), F.lit(True).alias("_is_team"))
    asked = p.join(teams, "team_name", "left_semi").select(F.col("team_name").alias("role_name")).distinct()
    reach = (reach_roles(role_grants, asked)
             .select(F.col("member_name").alias("student_name"), F.col("role_name").alias("team_name"),
                     F.lit(True).alias("_member")))
    j = p.join(studs, "student_name", "left").join(teams, "team_name", "left") \
        .join(reach, ["student_name", "team_name"], "left")
    result = (F.when(F.col("_is_student").isNull(), "not_student")
              .when(F.col("_is_team").isNull(), "not_team")
              .when(F.col("_member").isNotNull(), "true")
              .otherwise("false"))
    return j.select("student_name", "team_name", result.alias("result"))
