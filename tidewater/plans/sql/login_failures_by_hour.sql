-- Failed logins per user and UTC hour, written to a Parquet folder.
-- ${tables} is the folder of the source tables; ${sink} the output folder.
BEGIN
  CREATE OR REPLACE TEMPORARY VIEW logins
    USING parquet OPTIONS (path "${tables}/login_events.parquet");

  CREATE OR REPLACE TEMPORARY VIEW failures AS
    SELECT user_id, event_time DIV 3600 * 3600 AS hour_start, count(*) AS fails
    FROM logins
    WHERE event_type = 'fail' AND user_id IS NOT NULL
    GROUP BY user_id, event_time DIV 3600 * 3600;

  INSERT OVERWRITE DIRECTORY "${sink}" USING parquet
    SELECT user_id, hour_start, fails FROM failures;
END
