-- Room and server verdicts per minute.
WITH {{cascade}}
SELECT tick, kind, member, grp FROM v1
