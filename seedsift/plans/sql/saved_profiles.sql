SELECT run_id, if(json_valid(file_text), file_text, NULL)::JSON AS profile
FROM result_files
WHERE file_name = 'data_profile.json'
