-- The report feed restated through a fresh overlay of the boundaries on the census.
-- uses: reallocate_results
-- instead of overlap_pairs: build_crosswalks
SELECT * FROM reallocate_results
