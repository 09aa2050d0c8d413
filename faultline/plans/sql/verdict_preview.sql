-- The first ten verdicts per minute and kind, by member.
WITH {{cascade}}
SELECT tick, kind, member, grp FROM verdicts
QUALIFY row_number() OVER (PARTITION BY tick, kind ORDER BY member) <= 10
