WITH RECURSIVE marks AS (
    SELECT project_id, iid, last(try_cast(split_part(body, '#', 2) AS BIGINT) ORDER BY created_at, note_id) AS target
    FROM notes SEMI JOIN issues USING (project_id, iid)
    WHERE regexp_full_match(body, 'marked this issue as a duplicate of #[0-9]{1,18}') GROUP BY project_id, iid
), pointers AS (
    SELECT m.* FROM marks m JOIN issues i ON i.project_id = m.project_id AND i.iid = m.target WHERE m.iid <> m.target
), reached(project_id, iid, node) AS (
    SELECT project_id, iid, target FROM pointers
    UNION
    SELECT r.project_id, r.iid, p.target
    FROM reached r JOIN pointers p ON p.project_id = r.project_id AND p.iid = r.node
), ends AS (
    SELECT project_id, node FROM reached WHERE iid = node
    UNION
    (SELECT project_id, target FROM pointers EXCEPT SELECT project_id, iid FROM pointers)
), roots AS (
    SELECT project_id, iid, min(node) AS root_iid
    FROM (SELECT * FROM reached SEMI JOIN ends USING (project_id, node) UNION SELECT project_id, node, node FROM ends)
    GROUP BY project_id, iid
), timed AS (
    SELECT project_id, iid, root_iid, coalesce(sum(timespent_s), 0)::BIGINT AS own_s
    FROM roots LEFT JOIN {{timespent_table}} USING (project_id, iid) GROUP BY ALL
)
SELECT *, count(*) OVER family AS family_size, (sum(own_s) OVER family)::BIGINT AS family_s
FROM timed WINDOW family AS (PARTITION BY project_id, root_iid)
