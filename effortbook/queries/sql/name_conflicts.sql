SELECT n.author.username AS username, e.author AS author, count(*) AS entries,
       coalesce(sum(seconds), 0) / 3600 AS hours,
       count(*) OVER (PARTITION BY n.author.username) AS names_of_login,
       count(*) OVER (PARTITION BY e.author) AS logins_of_name
FROM {{time_entries}} e JOIN (SELECT DISTINCT * FROM notes) n USING (note_id)
WHERE n.author.username IS NOT NULL AND e.author IS NOT NULL
GROUP BY n.author.username, e.author
QUALIFY names_of_login > 1 OR logins_of_name > 1
