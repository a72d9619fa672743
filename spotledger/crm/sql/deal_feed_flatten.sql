-- Every delivery of a deal with its nested records as plain columns, for simpler tools.
SELECT record_id, id AS main_id,
       pipeline.id AS pipeline_id, pipeline.title AS pipeline_title,
       pipeline.isactive AS pipeline_isactive, pipeline.isdeleted AS pipeline_isdeleted,
       pipelinestep.id AS pipelinestep_id, pipelinestep.title AS pipelinestep_title,
       pipelinestep.sequenceorder AS pipelinestep_sequenceorder,
       pipelinestep.goaldeal AS pipelinestep_goaldeal,
       pipelinestep.goalvalue AS pipelinestep_goalvalue,
       pipelinestep.isactive AS pipelinestep_isactive,
       pipelinestep.isdeleted AS pipelinestep_isdeleted,
       pipelinestep.isplanning AS pipelinestep_isplanning,
       registeredbyuser.id AS registeredbyuser_id, registeredbyuser.name AS registeredbyuser_name,
       registeredbyuser.lastname AS registeredbyuser_lastname,
       registeredbyuser.login AS registeredbyuser_login,
       registeredbyuser.cpf AS registeredbyuser_cpf,
       responsibleuser.id AS responsibleuser_id, responsibleuser.name AS responsibleuser_name,
       responsibleuser.lastname AS responsibleuser_lastname,
       responsibleuser.login AS responsibleuser_login, responsibleuser.cpf AS responsibleuser_cpf,
       company.id AS company_id, company.name AS company_name, company.cnpjcpf AS company_cnpjcpf,
       dealtype.id AS dealtype_id, dealtype.description AS dealtype_description,
       dealtype.isactive AS dealtype_isactive,
       person.id AS person_id, person.name AS person_name, person.cpf AS person_cpf,
       organization.id AS organization_id, organization.name AS organization_name,
       organization.corporatename AS organization_corporatename,
       organization.cpf AS organization_cpf, organization.cnpj AS organization_cnpj,
       organization.isagency AS organization_isagency,
       organization.stateregistration AS organization_stateregistration,
       organization.municipalregistration AS organization_municipalregistration,
       organization.registerdate AS organization_registerdate,
       organization.company.id AS organization_company_id,
       organization.company.name AS organization_company_name,
       organization.company.cnpjcpf AS organization_company_cnpjcpf
FROM deal_feed
