"""Registry and membership maintenance as table-wide batch jobs.

Each operator takes a table of requests and the current tables, judges every request
against the tables as they were before the batch, and returns the changes: new table
versions, the rows that changed, and the requests refused with their reason. Nothing is
updated in place; callers publish the returned tables as new snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import ADMIN_ROLE, GROUP_ROLES, MAX_NAME_LENGTH, MEMBER_GROUPS
from auditlens.functions.names import fold_name
from auditlens.operators import membership
from auditlens.session import checkpoint_root

RESERVED_NAMES = tuple(MEMBER_GROUPS)
OWNERSHIP_COLUMNS = ["schema_name", "object_name", "kind_code", "signature", "old_owner", "new_owner"]


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (F.trim(c) == "")


# ---------------------------------------------------------------------------------------------
# Registration
# ---------------------------------------------------------------------------------------------

def validate_requests(requests: DataFrame, role_base: DataFrame, server_roles: DataFrame,
                      catalog_schemas: DataFrame) -> DataFrame:
    """Fold each registration request and give the first reason it is refused (null = valid).

    Adds ``role_name`` and ``schema_name`` folded (schema defaults to the name) and ``reason``.
    Null "ok if exists" flags count as true.
    """
    name = fold_name("role_name")
    req = requests.select(
        "seq", name.alias("role_name"), "full_name", "is_team", "group_name",
        F.col("schema_name").alias("_schema_given"),
        F.coalesce(fold_name("schema_name"), name).alias("schema_name"), "extra_info",
        F.coalesce("ok_if_role_exists", F.lit(True)).alias("ok_if_role_exists"),
        F.coalesce("ok_if_schema_exists", F.lit(True)).alias("ok_if_schema_exists"))
    rb = role_base.select("role_name", F.col("is_team").alias("_reg_team"), F.col("schema_name").alias("_reg_schema"))
    sr = server_roles.select("role_name", F.lit(True).alias("_on_server"))
    cs = catalog_schemas.select("schema_name", F.col("owner_name").alias("_schema_owner"))
    folded_names = role_base.select(F.lower("role_name").alias("_lower"), F.col("role_name").alias("_stored"))
    collisions = (req.select("role_name").distinct()
                  .join(folded_names, F.lower(F.col("role_name")) == F.col("_lower"))
                  .where(F.col("_stored") != F.col("role_name"))
                  .select("role_name").distinct().withColumn("_collides", F.lit(True)))
    j = (req.join(rb, "role_name", "left").join(sr, "role_name", "left").join(cs, "schema_name", "left")
         .join(collisions, "role_name", "left"))
    registered = F.col("_reg_team").isNotNull()
    reason = (F.when(F.col("role_name").isNull() | (F.col("role_name") == ""), "blank_name")
              .when(F.length("role_name") > MAX_NAME_LENGTH, "name_too_long")
              .when(F.col("is_team").isNull(), "null_team_flag")
              .when(~F.col("is_team") & _blank(F.col("full_name")), "blank_full_name")
              .when(F.col("_schema_given").isNotNull() & (F.col("schema_name") == ""), "empty_schema")
              .when(registered & (F.col("_reg_team") != F.col("is_team")), "team_flag_change")
              .when(registered & (F.col("_reg_schema") != F.col("schema_name")), "schema_change")
              .when(F.col("_on_server").isNotNull() & ~F.col("ok_if_role_exists"), "role_exists")
              .when(F.col("_schema_owner").isNotNull() & ~F.col("ok_if_schema_exists"), "schema_exists")
              .when(F.col("_schema_owner").isNotNull() & (F.col("_schema_owner") != F.col("role_name")),
                    "schema_owned_by_other")
              .when(F.col("role_name").isin(*RESERVED_NAMES), "reserved_name")
              .when(F.col("_collides").isNotNull(), "name_collision"))
    return j.select("seq", "role_name", "full_name", "is_team", "group_name", "schema_name", "extra_info",
                    reason.alias("reason"))


@dataclass
class Registration:
    """Result of :func:`register`: new table versions plus the refused requests."""

    role_base: DataFrame
    role_grants: DataFrame
    server_roles: DataFrame
    catalog_schemas: DataFrame
    refused: DataFrame
    added_grants: DataFrame
    decided: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in ("role_base", "role_grants", "server_roles", "catalog_schemas")}


def request_digest(requests: DataFrame) -> F.Column:
    """Stands for a request as it was submitted: its number and all it says."""
    return F.sha2(F.to_json(F.struct(*sorted(requests.columns))), 256)


def register(requests: DataFrame, role_base: DataFrame, role_grants: DataFrame, server_roles: DataFrame,
             catalog_schemas: DataFrame, decided: DataFrame | None = None) -> Registration:
    """Apply registration requests.

    Among valid requests for one folded name, the highest ``seq`` wins. A new name gets a
    registry row; a registered one keeps its team flag and schema and takes full name and
    extra info from the request, even when null. Each winner is granted its group role unless
    already a member, users get a server role that can log in, and missing schemas are added
    owned by the role.

    ``decided`` is the ledger of requests judged before (``digest, reason``). A request in it is not judged again:
    if it was refused it is refused for the same reason, else it has nothing left to do. So a batch sent twice
    changes nothing, whatever the first run or later jobs made of the tables.
    """
    # judged once: the refused list, the winners and every new table version read it
    checkpoint_root(requests.sparkSession)
    submitted = requests.select("seq", request_digest(requests).alias("digest"))
    judged = validate_requests(requests, role_base, server_roles, catalog_schemas).join(submitted, "seq")
    if decided is not None:
        former = decided.select("digest", F.col("reason").alias("_former"), F.lit(True).alias("_decided"))
        judged = (judged.join(former, "digest", "left").withColumn("_decided", F.col("_decided").isNotNull())
                  .withColumn("reason", F.when(F.col("_decided"), F.col("_former")).otherwise(F.col("reason"))).drop("_former"))
    else:
        judged = judged.withColumn("_decided", F.lit(False))
    judged = judged.checkpoint()
    ledger = judged.where(~F.col("_decided")).select("digest", "reason").distinct()
    judged = judged.where(~F.col("_decided") | F.col("reason").isNotNull()).drop("digest", "_decided")
    refused = judged.where(F.col("reason").isNotNull())
    valid = judged.where(F.col("reason").isNull())
    last = (valid.groupBy("role_name")
            .agg(F.max(F.struct("seq", "full_name", "is_team", "schema_name", "extra_info", "group_name"))
                 .alias("_r"))
            .select("role_name", "_r.*"))
    known = role_base.select("role_name", F.lit(True).alias("_known"))
    incoming = last.join(known, "role_name", "left")
    updates = incoming.where(F.col("_known").isNotNull()).select("role_name", F.col("full_name").alias("_new_full"),
                                                                 F.col("extra_info").alias("_new_extra"),
                                                                 F.lit(True).alias("_upd"))
    kept = (role_base.join(updates, "role_name", "left")
            .select("role_name",
                    F.when(F.col("_upd").isNotNull(), F.col("_new_full")).otherwise(F.col("full_name")).alias("full_name"),
                    "is_team", "schema_name",
                    F.when(F.col("_upd").isNotNull(), F.col("_new_extra")).otherwise(F.col("extra_info"))
                    .alias("extra_info")))
    new_rows = incoming.where(F.col("_known").isNull()).select("role_name", "full_name", "is_team", "schema_name",
                                                              "extra_info")
    new_base = kept.unionByName(new_rows)

    group_of = F.create_map(*[x for k, v in GROUP_ROLES.items() for x in (F.lit(k), F.lit(v))])
    wanted = (last.select(F.col("role_name").alias("member_name"),
                          group_of[F.lower(F.trim(F.col("group_name")))].alias("role_name"))
              .where(F.col("role_name").isNotNull()))
    added_grants = grant_missing(wanted, role_grants)
    new_grants = role_grants.unionByName(added_grants)

    server_new = (last.join(server_roles.select("role_name"), "role_name", "left_anti")
                  .select("role_name", F.lit(False).alias("is_superuser"), F.lit(False).alias("can_create_role"),
                          F.lit(False).alias("can_create_db"), (~F.col("is_team")).alias("can_login")))
    schemas_new = (last.select("schema_name", F.col("role_name").alias("owner_name"))
                   .join(catalog_schemas.select("schema_name"), "schema_name", "left_anti")
                   .groupBy("schema_name").agg(F.min("owner_name").alias("owner_name")))
    return Registration(new_base, new_grants, server_roles.unionByName(server_new),
                        catalog_schemas.unionByName(schemas_new), refused, added_grants, ledger)


def rerun_requests(log: DataFrame) -> DataFrame:
    """Which waiting requests of ``log`` were applied before, and which waiting batches came before.

    Two requests are the same if they say the same, whatever the case of an unquoted name. A waiting batch was sent
    before if an earlier batch holds all its waiting requests; only batches with its rarest request are compared.
    """
    said = F.sha2(F.to_json(F.struct(fold_name("role_name").alias("role_name"), "full_name", "is_team", "group_name", "schema_name",
                                     "extra_info", "ok_if_role_exists", "ok_if_schema_exists")), 256)
    requests = log.select("request_id", "batch_id", "outcome", "decided_at_utc", said.alias("said"))
    applied = (requests.where("outcome = 'applied'").groupBy("said")
               .agg(F.min(F.struct("request_id", "decided_at_utc")).alias("first")))
    waiting = requests.where("outcome IS NULL")

    held = requests.select(F.col("batch_id").alias("earlier"), "said").distinct()
    asked = waiting.select("batch_id", "said").distinct()
    spread = held.groupBy("said").agg(F.count("*").alias("batches"))
    rarest = asked.join(spread, "said").groupBy("batch_id").agg(F.min_by("said", "batches").alias("said"), F.count("*").alias("asked"))
    candidates = rarest.join(held, "said").where("earlier < batch_id").select("batch_id", "earlier", "asked")
    resent = (candidates.join(asked, "batch_id").join(held, ["earlier", "said"]).groupBy("batch_id", "earlier", "asked").agg(F.count("*").alias("found"))
              .where("found = asked").groupBy("batch_id").agg(F.min("earlier").alias("resent_batch_id")))
    return (waiting.join(applied, "said", "left").join(resent, "batch_id", "left")
            .select("request_id", "batch_id", F.col("first.request_id").alias("applied_request_id"),
                    F.col("first.decided_at_utc").alias("applied_at"), "resent_batch_id"))


# ---------------------------------------------------------------------------------------------
# Membership edges
# ---------------------------------------------------------------------------------------------

def grant_missing(requests: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Distinct (member_name, role_name) requests whose receiver does not already belong to the role.

    Membership is judged on the grants before the batch, reflexively and through chains.
    """
    req = requests.select("member_name", "role_name").where(
        F.col("member_name").isNotNull() & F.col("role_name").isNotNull()).distinct()
    reach = membership.reach_roles(role_grants, req.select("role_name").distinct())
    return req.join(reach, ["member_name", "role_name"], "left_anti")


@dataclass
class Revocation:
    status: DataFrame
    role_grants: DataFrame


def revoke_group(requests: DataFrame, role_grants: DataFrame, role_base: DataFrame,
                 server_roles: DataFrame) -> Revocation:
    """Revoke a group role from each requested role; the registry keeps its rows.

    ``requests`` has ``role_name`` and ``group_name`` (a group role such as 'grp_student' or
    its short name). Status is the first of 'invalid_group', 'undefined_role' (not on the
    server), 'unknown_role' (not registered), 'not_member' (no direct edge), else 'revoked'.
    """
    short = F.create_map(*[x for k, v in GROUP_ROLES.items() for x in (F.lit(k), F.lit(v))])
    g = F.coalesce(short[F.lower(F.trim(F.col("group_name")))], F.col("group_name"))
    req = requests.select("role_name", "group_name", g.alias("_group"))
    j = (req.join(server_roles.select("role_name", F.lit(True).alias("_srv")), "role_name", "left")
         .join(role_base.select("role_name", F.lit(True).alias("_reg")), "role_name", "left")
         .join(role_grants.select(F.col("member_name").alias("role_name"), F.col("role_name").alias("_group"),
                                  F.lit(True).alias("_edge")).distinct(), ["role_name", "_group"], "left"))
    status = (F.when(~F.col("_group").isin(*MEMBER_GROUPS), "invalid_group")
              .when(F.col("_srv").isNull(), "undefined_role")
              .when(F.col("_reg").isNull(), "unknown_role")
              .when(F.col("_edge").isNull(), "not_member")
              .otherwise("revoked"))
    judged = j.select("role_name", "group_name", "_group", status.alias("status"))
    revoked = judged.where(F.col("status") == "revoked").select(F.col("role_name").alias("member_name"),
                                                                F.col("_group").alias("role_name")).distinct()
    return Revocation(judged.drop("_group"),
                      role_grants.join(revoked, ["member_name", "role_name"], "left_anti"))


def _students_and_teams(role_base: DataFrame, role_grants: DataFrame) -> tuple[DataFrame, DataFrame]:
    studs = membership.students(role_base, role_grants).select(F.col("user_name").alias("student_name"),
                                                              F.lit(True).alias("_is_student"))
    teams = membership.registered_teams(role_base).select(F.col("role_name").alias("team_name"),
                                                          F.col("schema_name").alias("team_schema"),
                                                          F.lit(True).alias("_is_team"))
    return studs, teams


@dataclass
class TeamChange:
    status: DataFrame
    role_grants: DataFrame
    ownership: DataFrame | None = None
    catalog_objects: DataFrame | None = None


def team_add(requests: DataFrame, role_base: DataFrame, role_grants: DataFrame) -> TeamChange:
    """Add students to teams: status 'not_student', 'not_team', 'already_member' or 'added'."""
    req = requests.select("student_name", "team_name").distinct()
    studs, teams = _students_and_teams(role_base, role_grants)
    asked = req.join(teams, "team_name", "left_semi").select(F.col("team_name").alias("role_name")).distinct()
    reach = membership.reach_roles(role_grants, asked).select(
        F.col("member_name").alias("student_name"), F.col("role_name").alias("team_name"), F.lit(True).alias("_in"))
    j = req.join(studs, "student_name", "left").join(teams, "team_name", "left") \
        .join(reach, ["student_name", "team_name"], "left")
    status = (F.when(F.col("_is_student").isNull(), "not_student").when(F.col("_is_team").isNull(), "not_team")
              .when(F.col("_in").isNotNull(), "already_member").otherwise("added"))
    judged = j.select("student_name", "team_name", status.alias("status"))
    added = judged.where(F.col("status") == "added").select(F.col("student_name").alias("member_name"),
                                                           F.col("team_name").alias("role_name"))
    return TeamChange(judged, role_grants.unionByName(added))


def _hand_over_to_teams(leavers: DataFrame, teams: DataFrame, catalog_objects: DataFrame) -> DataFrame:
    """Objects a leaver owns in the team's schema, except foreign tables, moved to the team."""
    moves = leavers.join(teams.select("team_name", "team_schema"), "team_name")
    objs = catalog_objects.where(F.col("kind_code") != "f")
    return (objs.join(moves, (objs["schema_name"] == moves["team_schema"]) & (objs["owner_name"] == moves["student_name"]))
            .select("schema_name", "object_name", "kind_code", "signature", F.col("owner_name").alias("old_owner"),
                    F.col("team_name").alias("new_owner")))


def apply_ownership(catalog_objects: DataFrame, moves: DataFrame) -> DataFrame:
    """New catalog version with the owners of ``moves`` rows (schema, object, kind, signature) replaced."""
    keys = ["schema_name", "object_name", "kind_code", "signature", "owner_name"]
    m = (moves.select("schema_name", "object_name", "kind_code", "signature", F.col("old_owner").alias("owner_name"),
                      "new_owner")
         .groupBy(*keys[:-1], "owner_name").agg(F.min("new_owner").alias("_new"))
         .select(*[F.col(k).alias(f"_m{k}") for k in keys], "_new"))
    j = catalog_objects.join(m, [F.col(k).eqNullSafe(F.col(f"_m{k}")) for k in keys], "left")
    owner = F.coalesce(F.col("_new"), F.col("owner_name")).alias("owner_name")
    return j.select(*[owner if c == "owner_name" else F.col(c) for c in catalog_objects.columns])


def remove_objects(catalog_objects: DataFrame, drops: DataFrame) -> DataFrame:
    """Catalog version without the rows of ``drops`` (schema, object, kind, signature, owner)."""
    keys = ["schema_name", "object_name", "kind_code", "signature", "owner_name"]
    d = drops.select(*[F.col(k).alias(f"_d{k}") for k in keys]).distinct()
    return catalog_objects.join(d, [F.col(k).eqNullSafe(F.col(f"_d{k}")) for k in keys], "left_anti")


def team_remove(requests: DataFrame, role_base: DataFrame, role_grants: DataFrame,
                catalog_objects: DataFrame) -> TeamChange:
    """Remove students from teams; their objects in the team schema pass to the team.

    A request is valid for a student and a team; only a direct edge is removed, and a
    non-member is a no-op. Status: 'not_student', 'not_team', 'not_member' or 'removed'.
    """
    req = requests.select("student_name", "team_name").distinct()
    studs, teams = _students_and_teams(role_base, role_grants)
    edges = role_grants.select(F.col("member_name").alias("student_name"), F.col("role_name").alias("team_name"),
                               F.lit(True).alias("_edge")).distinct()
    j = req.join(studs, "student_name", "left").join(teams, "team_name", "left") \
        .join(edges, ["student_name", "team_name"], "left")
    status = (F.when(F.col("_is_student").isNull(), "not_student").when(F.col("_is_team").isNull(), "not_team")
              .when(F.col("_edge").isNull(), "not_member").otherwise("removed"))
    judged = j.select("student_name", "team_name", status.alias("status"))
    leavers = judged.where(F.col("status") == "removed").select("student_name", "team_name")
    new_grants = role_grants.join(leavers.select(F.col("student_name").alias("member_name"),
                                                 F.col("team_name").alias("role_name")),
                                  ["member_name", "role_name"], "left_anti")
    moves = _hand_over_to_teams(leavers, teams, catalog_objects)
    return TeamChange(judged, new_grants, moves, apply_ownership(catalog_objects, moves))


def judge_team_requests(team_requests: DataFrame, role_base: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Each team request with its names folded and the first reason it is refused (null = valid).

    Names in double quotes keep their case, others are lower-cased; nothing is trimmed. Adds ``reason``:
    'bad_action', 'not_student' or 'not_team'.
    """
    def fold(name: str) -> F.Column:
        c = F.col(name)
        quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
        return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(F.lower(c)).alias(name)

    studs, teams = _students_and_teams(role_base, role_grants)
    reason = (F.when(~F.coalesce(F.col("action").isin("add", "remove"), F.lit(False)), "bad_action")
              .when(F.col("_is_student").isNull(), "not_student").when(F.col("_is_team").isNull(), "not_team"))
    return (team_requests.select("seq", "action", fold("student_name"), fold("team_name"))
            .join(studs, "student_name", "left").join(teams, "team_name", "left")
            .select("seq", "action", "student_name", "team_name", reason.alias("reason")))


def change_teams(team_requests: DataFrame, role_base: DataFrame, role_grants: DataFrame,
                 catalog_objects: DataFrame) -> TeamChange:
    """Apply a batch of team requests; per student and team the valid request with the highest ``seq`` decides.

    Objects that a student who leaves owns in the team's schema pass to the team. ``status`` is that of
    :func:`judge_team_requests`.
    """
    judged = judge_team_requests(team_requests, role_base, role_grants).checkpoint()
    decided = (judged.where(F.col("reason").isNull())
               .groupBy(F.col("student_name").alias("member_name"), F.col("team_name").alias("role_name"))
               .agg(F.max_by("action", "seq").alias("_action")))
    edges = role_grants.select("member_name", "role_name")
    new_grants = (edges.join(decided, ["member_name", "role_name"], "left_anti")
                  .unionByName(decided.where("_action = 'add'").select("member_name", "role_name")))
    leavers = (decided.where("_action = 'remove'").join(edges, ["member_name", "role_name"], "left_semi")
               .select(F.col("member_name").alias("student_name"), F.col("role_name").alias("team_name")))
    teams = membership.registered_teams(role_base).select(F.col("role_name").alias("team_name"), F.col("schema_name").alias("team_schema"))
    moves = _hand_over_to_teams(leavers, teams, catalog_objects)
    return TeamChange(judged, new_grants, moves, apply_ownership(catalog_objects, moves))


def team_remove_all(team_names: DataFrame, role_base: DataFrame, role_grants: DataFrame,
                    catalog_objects: DataFrame) -> TeamChange:
    """Empty whole teams: every direct edge from a student to a listed team is removed.

    ``status`` holds the removed edges (member_name, role_name); edges from non-students such as
    nested teams stay.
    """
    studs, teams = _students_and_teams(role_base, role_grants)
    chosen = teams.join(team_names.select("team_name").distinct(), "team_name", "left_semi")
    removed = (role_grants.select(F.col("member_name").alias("student_name"), F.col("role_name").alias("team_name"))
               .distinct().join(chosen.select("team_name"), "team_name", "left_semi")
               .join(studs.select("student_name"), "student_name", "left_semi"))
    new_grants = role_grants.join(removed.select(F.col("student_name").alias("member_name"),
                                                 F.col("team_name").alias("role_name")),
                                  ["member_name", "role_name"], "left_anti")
    moves = _hand_over_to_teams(removed, teams, catalog_objects)
    edges = removed.select(F.col("student_name").alias("member_name"), F.col("team_name").alias("role_name"))
    return TeamChange(edges, new_grants, moves, apply_ownership(catalog_objects, moves))


# ---------------------------------------------------------------------------------------------
# Ownership
# ---------------------------------------------------------------------------------------------

SCHEMA_MOVABLE_KINDS = ("r", "p", "S", "v", "m", "c", "i", "t", "function")

# Kind words accepted by name-based reassignment, and the catalog kind codes they name.
KIND_WORDS = {
    "table": ("r", "p"),
    "sequence": ("S",),
    "view": ("v",),
    "materialized view": ("m",),
    "type": ("c",),
    "function": ("function",),
}
# Kinds that follow their table and are skipped, and kinds that cannot be reassigned.
FOLLOWING_KINDS = ("index", "toast")
REFUSED_KINDS = ("foreign table",)


@dataclass
class OwnershipChange:
    moved: DataFrame
    rejected: DataFrame
    catalog_objects: DataFrame


def reassign_in_schema(requests: DataFrame, catalog_objects: DataFrame) -> OwnershipChange:
    """Move every object of (schema_name, old_owner) to new_owner.

    Tables, partitioned tables, sequences, views, materialized views, types, indexes, TOAST
    tables and every function overload move; foreign tables do not and are listed as rejected.
    """
    req = requests.select("schema_name", F.col("old_owner").alias("owner_name"), "new_owner").distinct()
    matched = catalog_objects.join(req, ["schema_name", "owner_name"])
    moved = (matched.where(F.col("kind_code").isin(*SCHEMA_MOVABLE_KINDS))
             .select("schema_name", "object_name", "kind_code", "signature", F.col("owner_name").alias("old_owner"),
                     "new_owner"))
    rejected = (matched.where(~F.col("kind_code").isin(*SCHEMA_MOVABLE_KINDS))
                .select("schema_name", "object_name", "kind_code", "signature",
                        F.col("owner_name").alias("old_owner"), "new_owner",
                        F.when(F.col("kind_code") == "f", "foreign_table").otherwise("unsupported_kind").alias("reason")))
    return OwnershipChange(moved, rejected, apply_ownership(catalog_objects, moved))


def reassign_objects(requests: DataFrame, catalog_objects: DataFrame) -> OwnershipChange:
    """Move named objects of a kind to a new owner; a function name moves every overload.

    ``requests`` has ``object_kind`` (trimmed, case-insensitive), ``object_name`` qualified as
    'schema.object' (a bare name is looked up in 'public') and ``new_owner``. Index and TOAST
    requests are skipped (they follow their table); foreign tables and unknown kinds are rejected.
    """
    kind = F.lower(F.trim(F.col("object_kind")))
    codes = F.create_map(*[x for k, v in KIND_WORDS.items() for x in (F.lit(k), F.array(*[F.lit(c) for c in v]))])
    req = requests.select(kind.alias("_kind"), "object_name", "new_owner").distinct()
    judged = req.withColumn("reason", F.when(F.col("_kind").isin(*FOLLOWING_KINDS), "follows_table")
                            .when(codes[F.col("_kind")].isNull(), "unsupported_kind"))
    usable = (judged.where(F.col("reason").isNull())
              .select(F.explode(codes[F.col("_kind")]).alias("kind_code"),
                      F.when(F.contains("object_name", F.lit(".")), F.col("object_name"))
                      .otherwise(F.concat(F.lit("public."), "object_name")).alias("_qualified"), "new_owner"))
    target = usable.groupBy("kind_code", "_qualified").agg(F.min("new_owner").alias("new_owner"))
    # whole names are compared, as schemas and objects may hold dots themselves
    moved = (catalog_objects.withColumn("_qualified", F.concat_ws(".", "schema_name", "object_name"))
             .join(target, ["kind_code", "_qualified"])
             .select("schema_name", "object_name", "kind_code", "signature", F.col("owner_name").alias("old_owner"),
                     "new_owner").distinct())
    rejected = judged.where(F.col("reason").isNotNull()).select(
        F.col("_kind").alias("object_kind"), "object_name", "new_owner", "reason")
    return OwnershipChange(moved, rejected, apply_ownership(catalog_objects, moved))


# ---------------------------------------------------------------------------------------------
# Removal
# ---------------------------------------------------------------------------------------------

DISPOSITIONS = ("as_is", "drop", "drop_c", "assign", "xfer")


@dataclass
class Offboarding:
    status: DataFrame
    role_base: DataFrame
    role_grants: DataFrame
    server_roles: DataFrame
    object_actions: DataFrame
    schema_actions: DataFrame
    catalog_objects: DataFrame
    catalog_schemas: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name)
                for name in ("role_base", "role_grants", "server_roles", "catalog_objects", "catalog_schemas")}


def offboard(requests: DataFrame, role_base: DataFrame, role_grants: DataFrame, server_roles: DataFrame,
             catalog_objects: DataFrame, catalog_schemas: DataFrame, acting_user: str,
             without_server_role: bool = False) -> Offboarding:
    """Judge and apply removal requests; every request row gets a status.

    The named group edge is revoked first. Status is the first of 'unknown_role', 'registry_only',
    'remains_member', 'bad_disposition', 'conflicting_options', 'bad_new_owner', else 'done'. Done
    and registry-only roles lose their registry row; roles dropped from the server lose their server role and every edge; objects and schemas of done roles
    are labelled keep, drop or reassign, with ``without_server_role`` those of registry-only roles
    too. Activity history is never touched.
    """
    group_of = F.create_map(*[x for k, v in GROUP_ROLES.items() for x in (F.lit(k), F.lit(v))])
    disp = F.coalesce(F.regexp_replace(F.lower(F.trim(F.col("disposition"))), "-", "_"), F.lit("assign"))
    req = requests.select(
        "role_name", "group_name", F.coalesce("drop_from_server", F.lit(False)).alias("_drop_server"),
        F.coalesce("ok_if_remains_member", F.lit(True)).alias("_ok_member"), disp.alias("_disp"),
        F.coalesce(fold_name("new_owner"), F.lit(acting_user)).alias("_owner"),
        group_of[F.lower(F.trim(F.col("group_name")))].alias("_group"))
    keys = ["role_name", "group_name", "_drop_server", "_ok_member", "_disp", "_owner", "_group"]
    distinct_req = req.select(*keys).distinct()

    reaches_group = (membership.group_memberships(role_grants)
                     .select(F.col("member_name").alias("_via")).distinct().withColumn("_ok_via", F.lit(True)))
    edges = role_grants.select(F.col("member_name").alias("role_name"), F.col("role_name").alias("_via")).distinct()
    still = (distinct_req.select("role_name", "_group").distinct()
             .join(edges, "role_name")
             .where(F.col("_group").isNull() | (F.col("_via") != F.col("_group")))
             .join(reaches_group, "_via")
             .select(F.col("role_name").alias("_member"), F.col("_group").alias("_left")).distinct()
             .withColumn("_still", F.lit(True)))
    srv = server_roles.select("role_name", F.lit(True).alias("_srv"))
    owners_on_server = server_roles.select(F.col("role_name").alias("_owner_name"), F.lit(True).alias("_owner_srv"))
    j = (distinct_req.join(role_base.select("role_name", F.lit(True).alias("_reg")), "role_name", "left")
         .join(still, (F.col("role_name") == F.col("_member")) & F.col("_group").eqNullSafe(F.col("_left")), "left")
         .join(srv, "role_name", "left")
         .join(owners_on_server, F.col("_owner") == F.col("_owner_name"), "left"))
    assigns = F.col("_disp").isin("assign", "xfer")
    status = (F.when(F.col("_reg").isNull(), "unknown_role")
              .when(F.col("_srv").isNull(), "registry_only")
              .when(F.col("_still").isNotNull() & ~F.col("_ok_member"), "remains_member")
              .when(~F.col("_disp").isin(*DISPOSITIONS), "bad_disposition")
              .when(F.col("_disp").isin("as_is", "drop") & F.col("_drop_server"), "conflicting_options")
              .when(assigns & ((F.trim("_owner") == "") | F.col("_owner_srv").isNull()
                               | F.col("_owner").isin(*GROUP_ROLES.values(), ADMIN_ROLE)), "bad_new_owner")
              .otherwise("done"))
    # judged once: the status rows and every new table version read it
    judged = j.select(*keys, status.alias("status"),
                      F.when(assigns, F.col("_owner")).alias("new_owner")).checkpoint()
    answers = judged.select(*[F.col(k).alias(f"_j{k}") for k in keys], "status", "new_owner")
    per_row = req.join(answers, [F.col(k).eqNullSafe(F.col(f"_j{k}")) for k in keys]).select(
        "role_name", F.col("_disp").alias("disposition"), "new_owner", "status")

    effective = judged.where(F.col("status").isin("done", "registry_only"))
    done = judged.where(F.col("status") == "done")
    gone = effective.select("role_name").distinct()
    dropped = done.where(F.col("_drop_server")).select("role_name").distinct()
    revoked = (effective.where(F.col("_group").isNotNull())
               .select(F.col("role_name").alias("member_name"), F.col("_group").alias("role_name")).distinct())
    new_grants = (role_grants.join(revoked, ["member_name", "role_name"], "left_anti")
                  .join(dropped.select(F.col("role_name").alias("member_name")), "member_name", "left_anti")
                  .join(dropped, "role_name", "left_anti"))
    new_base = role_base.join(gone, "role_name", "left_anti")
    new_server = server_roles.join(dropped, "role_name", "left_anti")
    # one decision per role: to reassign goes before to drop, and to drop before to keep
    labelled = effective if without_server_role else done
    rank = F.when(assigns, 1).when(F.col("_disp").isin("drop", "drop_c"), 2).otherwise(3)
    decision = (labelled.groupBy("role_name").agg(F.min(F.struct(rank.alias("_rank"), "new_owner")).alias("_d"))
                .select("role_name", F.when(F.col("_d._rank") == 1, "reassign").when(F.col("_d._rank") == 2, "drop")
                        .otherwise("keep").alias("_action"),
                        F.col("_d.new_owner").alias("_new_owner")))
    action = F.col("_action")
    actions = (catalog_objects.join(decision, catalog_objects["owner_name"] == decision["role_name"])
               .select("schema_name", "object_name", "kind_code", "signature",
                       F.col("owner_name").alias("old_owner"), action.alias("action"),
                       F.when(action == "reassign", F.col("_new_owner")).alias("new_owner")))
    moves = actions.where(F.col("action") == "reassign").select(*OWNERSHIP_COLUMNS)
    drops = actions.where(F.col("action") == "drop").select("schema_name", "object_name", "kind_code", "signature",
                                                             F.col("old_owner").alias("owner_name"))
    objs = remove_objects(apply_ownership(catalog_objects, moves), drops)
    schemas = catalog_schemas.join(decision, catalog_schemas["owner_name"] == decision["role_name"], "left")
    new_schemas = (schemas.where(~action.eqNullSafe(F.lit("drop")))
                   .select("schema_name", F.when(action == "reassign", F.col("_new_owner")).otherwise(F.col("owner_name"))
                           .alias("owner_name")))
    schema_actions = (schemas.where(action.isNotNull())
                      .select("schema_name", F.col("owner_name").alias("old_owner"), action.alias("action"),
                              F.when(action == "reassign", F.col("_new_owner")).alias("new_owner")))
    return Offboarding(per_row, new_base, new_grants, new_server, actions, schema_actions, objs, new_schemas)


def drop_all_students(role_base: DataFrame, role_grants: DataFrame, server_roles: DataFrame,
                      catalog_objects: DataFrame, catalog_schemas: DataFrame, acting_user: str) -> Offboarding:
    """End-of-term removal of every current student with the default options."""
    studs = membership.students(role_base, role_grants)
    requests = studs.select(F.col("user_name").alias("role_name"), F.lit("student").alias("group_name"),
                            F.lit(False).alias("drop_from_server"), F.lit(True).alias("ok_if_remains_member"),
                            F.lit("assign").alias("disposition"), F.lit(None).cast("string").alias("new_owner"))
    return offboard(requests, role_base, role_grants, server_roles, catalog_objects, catalog_schemas, acting_user,
                    without_server_role=True)


def drop_all_teams(role_base: DataFrame, role_grants: DataFrame, server_roles: DataFrame,
                   catalog_objects: DataFrame, catalog_schemas: DataFrame, acting_user: str) -> Offboarding:
    """Remove every team: registry rows, the team-group edge, every edge into the team, objects reassigned."""
    teams = membership.registered_teams(role_base).select("role_name")
    requests = teams.select("role_name", F.lit("team").alias("group_name"), F.lit(False).alias("drop_from_server"),
                            F.lit(True).alias("ok_if_remains_member"), F.lit("assign").alias("disposition"),
                            F.lit(None).cast("string").alias("new_owner"))
    result = offboard(requests, role_base, role_grants, server_roles, catalog_objects, catalog_schemas, acting_user,
                      without_server_role=True)
    removed = result.status.where(F.col("status").isin("done", "registry_only")).select("role_name").distinct()
    result.role_grants = result.role_grants.join(removed, "role_name", "left_anti")
    return result


# ---------------------------------------------------------------------------------------------
# Change of term
# ---------------------------------------------------------------------------------------------

@dataclass
class TermChange:
    tables: dict[str, DataFrame]
    refused: dict[str, DataFrame]


def change_term(offboard_requests: DataFrame, role_requests: DataFrame, team_requests: DataFrame,
                tables: dict[str, DataFrame], acting_user: str) -> TermChange:
    """Remove leavers, register newcomers and change teams, each batch judged on the tables the one before leaves.

    ``tables`` holds the registry, grants, server roles, catalog schemas and objects by name; so does the result.
    ``refused`` holds each batch's refused requests with their reason.
    """
    now = dict(tables)

    def take(changed: dict[str, DataFrame]) -> None:
        # cut here: each batch reads its tables several times
        now.update({name: rows.checkpoint() for name, rows in changed.items()})

    left = offboard(offboard_requests, now["role_base"], now["role_grants"], now["server_roles"], now["catalog_objects"],
                    now["catalog_schemas"], acting_user)
    take(left.tables())
    joined = register(role_requests, now["role_base"], now["role_grants"], now["server_roles"], now["catalog_schemas"])
    take(joined.tables())
    teams = change_teams(team_requests, now["role_base"], now["role_grants"], now["catalog_objects"])
    take({"role_grants": teams.role_grants, "catalog_objects": teams.catalog_objects})
    return TermChange(now, {"refused_removals": left.status.where(~F.col("status").isin("done", "registry_only")),
                            "refused_registrations": joined.refused,
                            "refused_team_changes": teams.status.where(F.col("reason").isNotNull())})


def registry_changes(before: DataFrame, after: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Each role of either registry: 'removed', 'added', 'updated' or 'kept', and the number of teams it is directly in."""
    details = F.struct("full_name", "is_team", "schema_name", "extra_info")
    both = before.select("role_name", details.alias("_old")).join(after.select("role_name", details.alias("_new")), "role_name", "full")
    change = (F.when(F.col("_new").isNull(), "removed").when(F.col("_old").isNull(), "added")
              .when(F.col("_old").eqNullSafe(F.col("_new")), "kept").otherwise("updated"))
    teams = (role_grants.distinct().join(membership.registered_teams(after).select("role_name"), "role_name", "left_semi")
             .groupBy(F.col("member_name").alias("role_name")).agg(F.count("*").alias("_teams")))
    return (both.join(teams, "role_name", "left")
            .select("role_name", change.alias("change"),
                    F.when(F.col("_new").isNull(), 0).otherwise(F.coalesce("_teams", F.lit(0))).cast("bigint").alias("team_count")))
