"""Shared fragments of the DuckDB reference SQL that states what several
jobs return.  Each job's full statement is a constant beside its code;
these helpers only build the common clauses (current history, decimal
parsing, typed fixtures) so every statement reads the same way."""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-01-15 00:00:00'"


def decimal_sql(col: str) -> str:
    """Decimal text to DOUBLE: U+2212 read as minus, trimmed; else NULL."""
    t = f"trim(replace({col}, '−', '-'))"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


def bad_text_sql(col: str) -> str:
    """TRUE for text that is not a decimal number (NULL counts as bad)."""
    t = f"trim(replace({col}, '−', '-'))"
    return f"NOT coalesce(regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?'), FALSE)"


CURRENT_HISTORY = """current_history AS (
  SELECT * FROM match_history
  QUALIFY row_number() OVER (PARTITION BY element, fixture ORDER BY fetched_at DESC,
          total_points ASC NULLS LAST, bonus ASC NULLS LAST, minutes ASC NULLS LAST) = 1
), pool_max AS (
  SELECT league_id, season, max(round) AS max_round FROM current_history GROUP BY ALL
)"""


def recent_sql(n: int, name: str = "recent") -> str:
    return f"""{name} AS (
  SELECT h.* FROM current_history h JOIN pool_max m USING (league_id, season)
  WHERE h.round > m.max_round - {n}
)"""


TYPED_MEASURES = ", ".join(
    f"{decimal_sql(m)} AS {m}" for m in
    ("expected_goals", "expected_assists", "expected_goals_conceded"))

FIXTURES = """fx AS (
  SELECT DISTINCT ON (id) id, league_id, season, trim(home_team) AS home_team,
         trim(away_team) AS away_team, home_goals, away_goals, xg_home, xg_away,
         strptime(datetime, '%Y-%m-%d %H:%M:%S') AS kickoff, is_result
  FROM fixtures
), aliases AS (
  SELECT DISTINCT league_id, alias, name FROM team_aliases
)"""


PLAYER_DOCS = """docs AS (
  SELECT doc_id, element, league_id, season, fetched_at, status, body,
         CASE WHEN status <> 200 THEN 'status'
              WHEN body IS NULL THEN 'null_body'
              WHEN NOT json_valid(body)
                   OR coalesce(json_type(body, '$.history'), '') <> 'ARRAY' THEN 'invalid_json'
         END AS reason
  FROM player_docs
), newest AS (
  SELECT * FROM docs WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY element, league_id, season
                             ORDER BY fetched_at DESC, doc_id DESC) = 1
), items AS (
  SELECT n.league_id, n.season, n.fetched_at,
         unnest(from_json(json_extract(n.body, '$.history'),
           '[{"element": "BIGINT", "fixture": "BIGINT", "opponent_team": "BIGINT",
              "was_home": "BOOLEAN", "round": "INTEGER", "kickoff_time": "VARCHAR",
              "minutes": "INTEGER", "total_points": "INTEGER", "bonus": "INTEGER",
              "value": "INTEGER", "expected_goals": "VARCHAR", "expected_assists": "VARCHAR",
              "expected_goals_conceded": "VARCHAR"}]')) AS h
  FROM newest n
)"""
