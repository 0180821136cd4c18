-- Each stay's flags and first link under the wider definitions.
-- uses: links_ranked_time_first, respiratory_status, saps_vital_flags, instability_markers
-- reads: pao2 < 8 as pao2 < 9
-- reads: < 26.6 as < 40
-- reads: hr > 110 as hr > 100
-- reads: hr < 50 as hr < 60
-- reads: sbp < 90 as sbp < 100
-- reads: sbp > 180 as sbp > 160
-- reads: ph < 7.25 as ph < 7.3::DOUBLE
-- reads: temp < 35 as temp < 36
-- reads: J96|J80 as J96|J80|J69
-- reads: 'UGC12' as 'UGC12', 'GBB00'
-- reads: I42|I50 as I42
-- reads: 'DF025' as 'DF025', 'DF026'
-- reads: = '> 0,1' as IN ('> 0,1', '>0,1')
-- reads: AAC00|AAL00 as AAC00|AAL00|AAC40
-- reads: 'I60', 'i60' as 'I60', 'i60', 'I61', 'i61'
-- reads: '41002' as '41002', '71110'
SELECT vtfid_lopnr, hadm_id, dx_group, saps_hypoxia, ards, saps_tachycardia, saps_bradycardia,
    saps_hypotension, saps_hypertension, saps_acidosis, saps_hypothermia,
    respiratory_instability_markers, hemodynamic_instability_markers, sofa_high_norepi_dose
FROM respiratory_status JOIN saps_vital_flags USING (vtfid_lopnr) JOIN instability_markers USING (vtfid_lopnr)
LEFT JOIN (FROM links_ranked_time_first WHERE dx_order = 1) USING (vtfid_lopnr)
