"""Reference SQL for the `namesakes` query."""

from draftroom.plans.linking_sql import LINK_INPUTS

MERGE_GROUP_MEMBERS = f"""
    SELECT merge_kind, side, record_id,
           min(record_id) FILTER (side = 'combine') OVER same AS group_row_no,
           min(record_id) FILTER (side = 'career') OVER same AS group_player_code,
           count(*) FILTER (side = 'combine') OVER same AS n_combine,
           count(*) FILTER (side = 'career') OVER same AS n_career,
           IF(n_combine * n_career > 0, n_combine * n_career, n_combine + n_career) AS n_joined
    FROM (SELECT *, unnest(['outer', 'inner']) AS merge_kind FROM ({LINK_INPUTS}))
    WINDOW same AS (
        PARTITION BY merge_kind, first_name, last_name, year + (side = 'career')::INTEGER,
                     IF(merge_kind = 'outer', position, position_group)
    )
    QUALIFY merge_kind = 'outer' OR n_combine * n_career > 0
"""
