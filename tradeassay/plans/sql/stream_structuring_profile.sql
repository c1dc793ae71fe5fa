-- uses: structuring_profile
SELECT * EXCLUDE (flags) FROM structuring_profile
