WITH runs AS (SELECT * FROM eval_runs WHERE task_kind = 'digits'),
final AS (
    SELECT * FROM {{softmax_loss_accuracy}} SEMI JOIN runs USING (run_id)
    QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id)
)
SELECT run_id, 'settings' AS section_name, unnest(['batch_size', 'epochs', 'learning_rate']) AS entry_name,
       unnest([batch_size, epochs, learning_rate]::DOUBLE[]) AS entry_value
FROM runs
UNION ALL
SELECT run_id, 'final', split_name || unnest(['_loss', '_accuracy']), unnest([loss, accuracy])
FROM final
UNION ALL
SELECT run_id, 'classes', unnest(['precision_', 'recall_', 'f1_', 'support_']) || split_part(line_name, ' ', 1),
       unnest([precision_score, recall_score, f1_score, support])
FROM {{classification_report}} SEMI JOIN final USING (run_id, epoch_no)
WHERE split_name = 'test' AND line_name <> 'accuracy'
UNION ALL
SELECT run_id, 'confusion', actual || '_' || prediction, row_count
FROM {{confusion_matrix}} SEMI JOIN final USING (run_id, epoch_no)
WHERE split_name = 'test'
