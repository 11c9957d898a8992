SELECT * EXCLUDE (inference_timings) FROM (${current_results})
