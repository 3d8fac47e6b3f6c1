SELECT listen_time, listen_time::DATE AS day FROM ${stored_plays}
