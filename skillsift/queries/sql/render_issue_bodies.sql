-- uses: proposals
SELECT reply_id, proposal_no, array_to_string(
    ['## ' || title, '',
        '**Type**: `' || proposal_type || '` | **Priority**: `' || priority || '`', '']
    || if(target_skill <> '', ['**Target skill**: `' || target_skill || '`'], [])
    || if(namespace <> '', ['**Namespace**: `' || namespace || '`'], [])
    || ['', '### Description', '', coalesce(description, '')]
    || ['', '### Evidence', '', coalesce(evidence, '')]
    || if(suggested_content <> '',
          ['', '### Suggested SKILL.md', '', '```markdown', suggested_content, '```'], [])
    || ['', '---', '*Generated by advisor*'],
    chr(10)
) AS body
FROM proposals WHERE problem IS NULL
