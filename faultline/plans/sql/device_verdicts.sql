-- ISP-region and device verdicts per minute.
WITH {{cascade}}
SELECT tick, kind, member, grp FROM v2
