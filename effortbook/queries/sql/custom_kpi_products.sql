WITH lines AS (
    SELECT * REPLACE (translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line)
    FROM {{text_lines}}
), reported AS (
    SELECT project_id, iid, note_id, line_no, name, number FROM {{kpi_values}}
    UNION ALL (
        WITH commands(name, type, pattern) AS (VALUES
            ('trained', 'int', '/trained'), ('computesaved', 'time', '/computesaved'))
        SELECT project_id, iid, note_id, line_no, name, number FROM {{command_values}})
), counted AS (
    SELECT *, 'projects' AS product FROM reported
    UNION ALL
    SELECT *, 'ledger' FROM reported WHERE note_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY note_id, name)
)
SELECT project_id, iid, product,
       (sum(number) FILTER (name = 'timesaved'))::BIGINT AS timesaved,
       (sum(number) FILTER (name = 'projects'))::BIGINT AS projects,
       (sum(number) FILTER (name = 'publications'))::BIGINT AS publications,
       (sum(number) FILTER (name = 'software'))::BIGINT AS software,
       (sum(number) FILTER (name = 'datasets'))::BIGINT AS datasets,
       (sum(number) FILTER (name = 'outputs'))::BIGINT AS outputs,
       (sum(number) FILTER (name = 'trained'))::BIGINT AS trained,
       (sum(number) FILTER (name = 'computesaved'))::BIGINT AS computesaved
FROM (SELECT project_id, iid, unnest(['projects', 'ledger']) AS product FROM issues)
LEFT JOIN counted USING (project_id, iid, product)
GROUP BY ALL
