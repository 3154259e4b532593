"""The programme's batch jobs and reports, by topic.

Most are functions of a session and the folder of loaded tables. Those that store tables take an
`output` folder. Beside a job, a `.sql` file of the same name states its result in plain DuckDB
SQL over the views of `shared_views.sql`; the tests hold each job to that statement.
"""
